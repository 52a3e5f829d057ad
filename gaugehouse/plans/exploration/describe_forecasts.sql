WITH texts AS (SELECT facility_id, region FROM fact_forecast), numbers AS (
    SELECT COLUMNS('_value_') FROM fact_forecast
), moments AS (
    SELECT 'forecast_timestamp' AS column_name, forecast_timestamp AS moment FROM fact_forecast
    UNION ALL SELECT 'last_update_date', last_update_date FROM fact_forecast
)
SELECT * FROM ${text_figures}
UNION ALL BY NAME
SELECT * FROM ${numeric_figures}
UNION ALL BY NAME
SELECT * REPLACE (coalesce(n, 0) AS n, coalesce(missing, 0) AS missing)
FROM unnest(['forecast_timestamp', 'last_update_date']) AS names(column_name)
LEFT JOIN ${date_figures} USING (column_name)
