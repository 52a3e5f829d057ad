-- Every value row of a country with an eligible facility, beside every volume row of its country and week number.
WITH eligible AS (
    SELECT DISTINCT facility_id, country FROM dim_facility WHERE hub_id IS NOT NULL AND facility_type IS NOT NULL
), snapshots AS (
    SELECT *, regexp_replace(country_code, '^C([1-5])$', 'Country\1') AS country, week(snapshot_date) AS iso_week
    FROM fact_daily_value
    WHERE snapshot_date > TIMESTAMP '2024-12-31'
), volumes AS (
    SELECT *, week(metric_date) AS iso_week
    FROM ${unit_counts} JOIN eligible USING (facility_id)
    WHERE metric_date > TIMESTAMP '2024-12-31' AND volume_metric <> 0
)
SELECT country_code, snapshot_date, total_value, facility_id, metric_date, volume_metric
FROM snapshots LEFT JOIN volumes USING (country, iso_week)
WHERE country IN (SELECT country FROM eligible)
