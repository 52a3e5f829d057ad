WITH ages AS (SELECT age / 365 AS v FROM health_survey WHERE age IS NOT NULL), grid AS (
    SELECT unnest(range(1000)) AS point, min(v) AS low, max(v) - min(v) AS span, stddev_samp(v) * count(*) ** -0.2 AS h
    FROM ages
    HAVING min(v) < max(v)
), curve AS (
    SELECT point, x, avg(exp(-0.5 * ((x - v) / h) ** 2) / (h * sqrt(2 * pi()))) AS height
    FROM (SELECT *, low - span / 2 + point * 2 * span / 999 AS x FROM grid), ages
    GROUP BY ALL
)
SELECT point::INT AS point, x, if(height < 1e-12, 0, height) AS density FROM curve
