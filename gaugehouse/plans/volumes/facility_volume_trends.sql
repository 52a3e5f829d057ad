WITH points AS (
    SELECT facility_id, metric_date::DATE AS day, day - DATE '2025-01-01' AS x, volume_metric AS y
    FROM ${unit_counts}
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT facility_id, count(*) AS n, if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept, max(day) + 28 AS target_date,
       slope * (max(x) + 28) + intercept AS projected_volume
FROM points
GROUP BY facility_id
