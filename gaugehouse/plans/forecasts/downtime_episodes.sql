WITH spans AS (
    SELECT facility_id, start_time, end_time FROM ${work_intervals} WHERE facility_id IS NOT NULL AND end_time > start_time
), judged AS (
    SELECT *,
           (SELECT count(*) FROM spans AS other WHERE other.facility_id = own.facility_id
            AND other.start_time <= own.start_time AND other.end_time > own.start_time) AS running,
           NOT EXISTS (FROM spans AS other WHERE other.facility_id = own.facility_id
                       AND other.start_time < own.start_time AND other.end_time >= own.start_time) AS opens
    FROM spans AS own
), grouped AS (
    SELECT *, max(start_time) FILTER (opens) OVER (PARTITION BY facility_id ORDER BY start_time) AS episode_start
    FROM judged
)
SELECT facility_id, episode_start, max(end_time) AS episode_end, count(*) AS intervals, max(running) AS peak_intervals,
       (epoch_us(episode_end) - epoch_us(episode_start)) / 6e7 AS elapsed_minutes,
       sum(epoch_us(end_time) - epoch_us(start_time)) / 6e7 AS booked_minutes
FROM grouped
GROUP BY facility_id, episode_start
