WITH disturbances AS (
    SELECT * EXCLUDE (minutes_affected, impact_bps), avg(minutes_affected) / 60 AS hours
    FROM fact_buffer_events
    WHERE year(event_start) >= 2025
    GROUP BY ALL
)
SELECT facility_id, event_start::DATE AS date, region_code,
       week(event_start)::INT AS week_number, year(event_start)::INT AS year, sum(hours) AS total_buffer_hours
FROM disturbances JOIN (SELECT DISTINCT * FROM dim_facility WHERE hub_id IS NOT NULL) USING (facility_id)
GROUP BY ALL
