SELECT facility_id, process_name, start_time, end_time, total_hours FROM fact_performance WHERE facility_id = 'FAC002'
