WITH candidates AS ${snapshot_volume_rows}, snapshot_values AS (
    SELECT country_code, snapshot_date, avg(total_value) AS avg_value FROM candidates GROUP BY ALL
), same_week AS (
    SELECT country_code, snapshot_date, facility_id, avg(volume_metric) AS avg_volume
    FROM candidates
    WHERE isoyear(metric_date) = isoyear(snapshot_date)
    GROUP BY ALL
), baseline AS (
    SELECT country_code, snapshot_date, facility_id, avg_value, avg_volume
    FROM snapshot_values LEFT JOIN same_week USING (country_code, snapshot_date)
)
SELECT * FROM ${baseline_bps}
