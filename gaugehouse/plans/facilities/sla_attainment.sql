WITH finished AS (
    SELECT DISTINCT facility_id, process_name, start_time, end_time, date_sub('minute', start_time, end_time) AS minutes
    FROM fact_performance
    WHERE year(start_time) >= 2025 AND end_time >= start_time
)
SELECT facility_id, process_name, start_time::DATE AS date, sla_minutes, count(*) AS intervals,
       count(*) FILTER (minutes <= sla_minutes) AS within_sla,
       100 * avg((minutes <= sla_minutes)::INT) AS attainment_pct, avg(minutes) AS mean_minutes
FROM finished JOIN ${sla_targets} USING (facility_id, process_name)
GROUP BY ALL
