-- Box-plot figures per box of a table named observations (box, value), which the including query defines.
WITH judged AS (
    SELECT box, value::DOUBLE AS x, quantile_cont(x, [0.25, 0.5, 0.75]) OVER (PARTITION BY box) AS q,
           x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM observations
    WHERE value IS NOT NULL
)
SELECT box, count(*) AS n, avg(x) AS mean, q[1] AS q1, q[2] AS median, q[3] AS q3,
       min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM judged
GROUP BY box, q
