-- The volume rows under the weekly review's names.
SELECT metric_type AS metric, facility_id AS site, yearweek(metric_date)::INT AS week, metric_date,
       volume_metric AS value
FROM fact_volume
WHERE metric_type IN ('metric_a_rate', 'metric_b_value', 'metric_c_count', 'metric_d_units')
