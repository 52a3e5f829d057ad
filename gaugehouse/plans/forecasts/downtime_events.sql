SELECT facility_id, country, facility_type, process_name, process_group, start_time, end_time,
       start_time::DATE AS event_date, week(start_time)::INT AS week_number, year(start_time)::INT AS year,
       date_sub('minute', start_time, end_time) AS total_downtime_minutes, total_hours
FROM ${work_intervals}
