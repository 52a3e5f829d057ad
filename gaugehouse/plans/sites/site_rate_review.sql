WITH rates AS (SELECT * FROM ${site_readings} WHERE metric = 'metric_a_rate'), sheets AS (
    SELECT 'wide' AS sheet, grid.site, grid.week, if(count(DISTINCT value) = 1, min(value), NULL) AS rate,
           count(DISTINCT value) > 1 AS conflict
    FROM (SELECT * FROM (SELECT DISTINCT site FROM rates), (SELECT DISTINCT week FROM rates WHERE week > 0)) AS grid
    LEFT JOIN rates ON rates.site IS NOT DISTINCT FROM grid.site AND rates.week = grid.week
    GROUP BY ALL
    UNION ALL
    SELECT 'total', site, NULL, avg(value), false FROM rates GROUP BY site
)
SELECT sheet, site, week, round_even(rate * 100, 0)::BIGINT || '%' AS rate_text, conflict FROM sheets
