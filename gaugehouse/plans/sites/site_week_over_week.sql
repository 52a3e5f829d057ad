WITH weeks AS (
    SELECT metric, site, date_trunc('week', metric_date)::DATE AS week_start, round(sum(coalesce(value, 0)), 3) AS total
    FROM ${site_readings}
    WHERE metric <> 'metric_a_rate' AND site IS NOT NULL AND metric_date IS NOT NULL
    GROUP BY ALL
)
SELECT now.*, (now.total - week_ago.total) / nullif(week_ago.total, 0) * 100 AS wow_pct,
       (now.total - year_ago.total) / nullif(year_ago.total, 0) * 100 AS yoy_pct
FROM weeks AS now
LEFT JOIN weeks AS week_ago
  ON week_ago.metric = now.metric AND week_ago.site = now.site AND week_ago.week_start = now.week_start - 7
LEFT JOIN weeks AS year_ago
  ON year_ago.metric = now.metric AND year_ago.site = now.site AND year_ago.week_start = now.week_start - 364
