WITH means AS (
    SELECT region, facility_id, forecast_timestamp::DATE AS forecast_date, avg(COLUMNS('_value_')),
           max(last_update_date) AS last_update_date
    FROM fact_forecast
    WHERE forecast_timestamp > TIMESTAMP '2024-12-31 23:59:59' AND COLUMNS('_value_') > 0
    GROUP BY ALL
), differences AS (
    SELECT *, (actual_value_a - forecast_value_a) / forecast_value_a * 100 AS a,
              (actual_value_b - forecast_value_b) / forecast_value_b * 100 AS b
    FROM means
)
SELECT region, facility_id, forecast_date, COLUMNS('^forecast_value'), COLUMNS('^actual_value'),
       round(COLUMNS('^([ab])$'), 2) + 0 AS "forecast_\1_pct_diff",
       if(abs(COLUMNS('^([ab])$')) > 5, 'Not Aligned', 'Aligned') AS "forecast_\1_alignment_status",
       last_update_date
FROM differences
