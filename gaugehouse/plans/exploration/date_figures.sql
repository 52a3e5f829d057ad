-- The summary per column_name of a table named moments (column_name, moment), which the including query defines.
WITH figures AS (
    SELECT column_name, count(day) AS n, count(*) - count(day) AS missing, min(day) AS min_date,
           quantile_cont(day, 0.25) AS q1_date, median(day) AS median_date, avg(day) AS mean_date,
           quantile_cont(day, 0.75) AS q3_date, max(day) AS max_date
    FROM (SELECT column_name, moment::DATE - DATE '1970-01-01' AS day FROM moments)
    GROUP BY column_name
)
SELECT column_name, n, missing, DATE '1970-01-01' + floor(COLUMNS('^(.*_date)$'))::INT AS "\1" FROM figures
