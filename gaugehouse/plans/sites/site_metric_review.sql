WITH readings AS (SELECT * FROM ${site_readings} WHERE metric <> 'metric_a_rate'), complete AS (
    SELECT * FROM readings WHERE week IS NOT NULL AND value IS NOT NULL
), grid AS (
    SELECT *
    FROM (SELECT DISTINCT metric, site FROM complete) JOIN (SELECT DISTINCT metric, week FROM complete) USING (metric)
)
SELECT grid.metric, 'wide' AS sheet, grid.site, grid.week, coalesce(sum(value), 0) AS value
FROM grid
LEFT JOIN complete
  ON complete.metric = grid.metric AND complete.site IS NOT DISTINCT FROM grid.site AND complete.week = grid.week
GROUP BY ALL
UNION ALL
SELECT metric, 'total', site, NULL, coalesce(sum(value), 0) FROM readings GROUP BY metric, site
