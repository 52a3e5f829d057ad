WITH moments AS (
    SELECT 'start_time' AS column_name, start_time AS moment FROM fact_performance
    UNION ALL SELECT 'end_time', end_time FROM fact_performance
    UNION ALL SELECT 'event_start', event_start FROM fact_buffer_events
    UNION ALL SELECT 'event_end', event_end FROM fact_buffer_events
    UNION ALL SELECT 'event_date', event_date FROM fact_quality_events
)
SELECT * REPLACE (coalesce(n, 0) AS n, coalesce(missing, 0) AS missing)
FROM unnest(['start_time', 'end_time', 'event_start', 'event_end', 'event_date']) AS names(column_name)
LEFT JOIN ${date_figures} USING (column_name)
