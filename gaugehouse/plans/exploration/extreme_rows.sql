SELECT list_name,
       (row_number() OVER (PARTITION BY list_name ORDER BY sort_key, facility_id, start_time, total_hours))::INT
           AS position,
       facility_id, start_time, total_hours
FROM fact_performance, LATERAL (
    VALUES ('largest', -total_hours, 10), ('smallest', total_hours, 20), ('first', epoch_us(start_time), 5)
) AS lists(list_name, sort_key, places)
WHERE sort_key IS NOT NULL
QUALIFY position <= places
