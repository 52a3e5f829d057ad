WITH metrics AS (
    SELECT report, count(metric) AS dashboard,
           count(DISTINCT [site]) FILTER (metric = 'metric_a_rate' OR week + value IS NOT NULL) AS wide,
           count(DISTINCT [site]) FILTER (metric IS NOT NULL) AS total
    FROM unnest(['metric_a_rate', 'metric_b_value', 'metric_c_count', 'metric_d_units']) AS reports(report)
    LEFT JOIN ${site_readings} ON metric = report
    GROUP BY report
), causes AS (
    SELECT 'root_cause' AS report, count(*) AS dashboard, count(DISTINCT [process_path, event_cause]) AS by_process,
           count(DISTINCT [event_cause]) AS total_root_cause
    FROM fact_buffer_events
)
SELECT * FROM (UNPIVOT metrics ON dashboard, wide, total INTO NAME sheet VALUE row_count)
UNION ALL
SELECT * FROM (UNPIVOT causes ON dashboard, by_process, total_root_cause INTO NAME sheet VALUE row_count)
