-- The summary of each column of a table named numbers, which the including query defines. A row of nulls keeps the
-- columns of an empty table in the result.
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (SELECT numbers.* FROM (SELECT 1) LEFT JOIN numbers ON true)
     UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
