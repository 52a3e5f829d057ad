SELECT row_id, company, industry, city, country_region, valuation_billions
FROM ${parsed_listings}
WHERE (industry = 'Hardware' AND city IN ('Beijing', 'San Francisco', 'London'))
   OR (industry = 'Artificial intelligence' AND city = 'London')
