SELECT company, row_id, valuation, date_joined, industry, count(*) OVER (PARTITION BY company) AS listings
FROM companies
QUALIFY row_id = min(row_id) OVER (PARTITION BY company)
