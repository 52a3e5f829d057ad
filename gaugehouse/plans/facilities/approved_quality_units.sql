SELECT facility_id, date, week(date)::INT AS week_number, year(date)::INT AS year,
       sum(event_units)::BIGINT AS total_event_units
FROM ${approved_events}
GROUP BY ALL
