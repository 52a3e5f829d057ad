SELECT facility_id, start_time, coalesce(sum(total_hours), 0) AS hours,
       sum(hours) OVER (PARTITION BY facility_id ORDER BY start_time) AS facility_running_hours,
       sum(hours) OVER (ORDER BY start_time, facility_id) AS network_running_hours
FROM fact_performance
WHERE facility_id IS NOT NULL AND start_time IS NOT NULL
GROUP BY facility_id, start_time
