-- Work intervals from 2025 on, with their restated hours averaged.
SELECT facility_id, country, facility_type, process_name, process_group, start_time, end_time,
       avg(COLUMNS('_hours$'))
FROM fact_performance
WHERE facility_type IS NOT NULL AND year(start_time) >= 2025
GROUP BY ALL
