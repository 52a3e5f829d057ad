WITH sets AS (
    SELECT 'fact_volume' AS table_name, list(copies) AS sizes
    FROM (SELECT *, count(*) AS copies FROM fact_volume GROUP BY ALL)
    UNION ALL
    SELECT 'fact_performance' AS table_name, list(copies) AS sizes
    FROM (SELECT *, count(*) AS copies FROM fact_performance GROUP BY ALL)
    UNION ALL
    SELECT 'fact_quality_events' AS table_name, list(copies) AS sizes
    FROM (SELECT *, count(*) AS copies FROM fact_quality_events GROUP BY ALL)
    UNION ALL
    SELECT 'fact_event_status' AS table_name, list(copies) AS sizes
    FROM (SELECT *, count(*) AS copies FROM fact_event_status GROUP BY ALL)
    UNION ALL
    SELECT 'fact_buffer_events' AS table_name, list(copies) AS sizes
    FROM (SELECT *, count(*) AS copies FROM fact_buffer_events GROUP BY ALL)
    UNION ALL
    SELECT 'fact_forecast' AS table_name, list(copies) AS sizes
    FROM (SELECT *, count(*) AS copies FROM fact_forecast GROUP BY ALL)
)
SELECT table_name, coalesce(list_sum(sizes), 0)::BIGINT AS row_count, coalesce(len(sizes), 0) AS distinct_rows,
       row_count - distinct_rows AS duplicate_rows, coalesce(list_max(sizes), 0) AS max_copies
FROM sets
