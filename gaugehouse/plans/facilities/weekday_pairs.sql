-- Every hours row beside every disturbance of its facility and weekday. The library never forms these pairs.
SELECT hours.*, event_start, minutes_affected, impact_bps, dayname(start_time) AS weekday
FROM fact_performance AS hours
JOIN fact_buffer_events AS events
  ON hours.facility_id = events.facility_id AND isodow(start_time) = isodow(event_start)
