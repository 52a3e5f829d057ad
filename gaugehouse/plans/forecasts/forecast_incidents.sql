WITH stops AS (SELECT * RENAME (event_date AS forecast_date) FROM ${downtime_events}),
     incidents AS (SELECT * RENAME (date AS forecast_date) FROM ${approved_events})
SELECT forecast_date, region, facility_id, forecast_b_pct_diff, forecast_a_pct_diff,
       forecast_b_alignment_status, forecast_a_alignment_status,
       total_downtime_minutes, total_hours AS downtime_total_hours, event_units AS affected_units
FROM ${forecast_accuracy}
LEFT JOIN stops USING (facility_id, forecast_date)
LEFT JOIN incidents USING (facility_id, forecast_date)
