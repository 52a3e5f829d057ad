SELECT site, week, median(value) FILTER (metric = 'metric_a_rate') AS metric_a_rate,
       round(sum(coalesce(value, 0)) FILTER (metric = 'metric_b_value'), 3) AS metric_b_value,
       sum(coalesce(value, 0)) FILTER (metric = 'metric_c_count') AS metric_c_count,
       sum(coalesce(value, 0)) FILTER (metric = 'metric_d_units') AS metric_d_units
FROM ${site_readings}
WHERE week IS NOT NULL
GROUP BY ALL
