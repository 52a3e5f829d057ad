-- The company list with its dates and valuations read.
SELECT *,
       CASE WHEN regexp_full_match(date_joined, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(date_joined, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS joined_on,
       try_cast(regexp_extract(valuation, '^\$(\d+)B$', 1) AS BIGINT) AS valuation_billions,
       year(joined_on) - year_founded AS years_to_join
FROM companies
