SELECT row_id, length(company)::INT AS name_length, left(company, 3) AS name_prefix, right(company, 2) AS name_suffix,
       array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN split(trim(city, E' \t\n\r'), ' ')], ' ')
           AS city_title,
       replace(industry, '&', 'and') AS industry_plain, trim(valuation, '$B') AS valuation_core,
       split(select_investors, ', ')[1] AS investor_1, split(select_investors, ', ')[2] AS investor_2,
       city || ', ' || country_region AS place_label
FROM companies
