WITH texts AS (SELECT * EXCLUDE (line_id, week_number, year_number_sun) FROM rate_exports)
SELECT * FROM ${text_figures}
