WITH periods AS (
    SELECT *, date_trunc(grain, date)::DATE AS period_start FROM ${facility_scorecard}, unnest(['week', 'year']) AS _(grain)
)
SELECT subcategory, metric, unit, grain, period_start,
       CASE grouping(region, facility_id) WHEN 0 THEN 'facility' WHEN 1 THEN 'region' ELSE 'network' END AS level,
       region, facility_id, count(*) AS value_count, count(DISTINCT facility_id) AS facilities,
       sum(metric_value) AS total_value, avg(metric_value) AS mean_value, max(metric_value) AS max_value
FROM periods
GROUP BY subcategory, metric, unit, grain, period_start, ROLLUP (region, facility_id)
