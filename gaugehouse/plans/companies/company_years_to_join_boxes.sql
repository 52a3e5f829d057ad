WITH observations AS (SELECT month(joined_on)::INT AS box, years_to_join AS value FROM ${parsed_listings})
SELECT box AS month_number, monthname(make_date(2000, box, 1)) AS month_name, * EXCLUDE (box, mean) FROM ${box_figures}
