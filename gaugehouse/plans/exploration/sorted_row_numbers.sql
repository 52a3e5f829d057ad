SELECT row_number() OVER (ORDER BY facility_id, start_time DESC, total_hours) AS row_num,
       facility_id, start_time, total_hours
FROM fact_performance
