WITH days AS MATERIALIZED ${facility_day_metrics}, lines AS (
    SELECT days.*, line.*, NULL AS process_type
    FROM days, LATERAL (VALUES
        (1, 'Speed', 'Performance Metric A', 'bps', metric_a_bps),
        (2, 'Speed', 'Performance Metric B', 'bps', metric_b_bps),
        (3, 'Speed', 'Performance Metric C', 'bps', metric_c_bps),
        (4, 'Speed', 'Performance Metric D', 'bps', metric_d_bps),
        (5, 'Speed', 'Performance Metric E', 'bps', metric_e_bps),
        (7, 'Quality', 'Quality Events', 'DPMO', total_event_units),
        (8, 'Cost', 'Resource Hours Type 1', 'hours', total_buffer_hours),
        (9, 'Cost', 'Resource Hours Type 2', 'hours', total_buffer_hours),
        (10, 'Cost', 'Resource Hours Type 3', 'hours', total_buffer_hours),
        (11, 'Cost', 'Buffer Management', '%', total_buffer_hours),
        (12, 'Cost', 'Resource Hours Type 4', 'hours', total_buffer_hours),
        (13, 'Cost', 'Resource Hours Type 5', 'hours', total_buffer_hours)
    ) AS line(rank, subcategory, metric, unit, metric_value)
    UNION ALL
    SELECT days.*, 6, 'Speed', 'SLA - ' || process_name, 'mins', sla_minutes, process_name
    FROM days JOIN ${sla_targets} USING (facility_id)
)
SELECT row_number() OVER (ORDER BY rank, date, facility_id, process_type, region, metric_value) AS row_num,
       'Output' AS category, subcategory, metric, unit, date, week_number, year, region, facility_id, process_type,
       metric_value
FROM lines
WHERE metric_value IS NOT NULL
