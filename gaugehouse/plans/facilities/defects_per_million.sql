WITH defective AS (
    SELECT facility_id, strftime(date, '%Y-%m') AS month, sum(event_units) AS units FROM ${approved_events} GROUP BY ALL
), processed AS (
    SELECT facility_id, strftime(metric_date, '%Y-%m') AS month, sum(volume_metric) AS units
    FROM ${unit_counts}
    WHERE metric_date >= TIMESTAMP '2024-12-31'
    GROUP BY ALL
)
SELECT facility_id, month, 1e6 * coalesce(defective.units, 0) / nullif(processed.units, 0) AS defects_per_million
FROM defective FULL JOIN processed USING (facility_id, month)
WHERE facility_id IS NOT NULL
