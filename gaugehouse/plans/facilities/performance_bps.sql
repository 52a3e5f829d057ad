WITH baseline AS (
    SELECT country_code, snapshot_date, facility_id, avg(total_value) AS avg_value, avg(volume_metric) AS avg_volume
    FROM ${snapshot_volume_rows}
    GROUP BY ALL
)
SELECT * FROM ${baseline_bps}
