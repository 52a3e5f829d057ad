SELECT nullif(facility_id, '') AS facility_id, nullif(process_path, '') AS process_path, event_start, event_end,
       nullif(event_family, '') AS event_family, nullif(event_cause, '') AS event_cause,
       nullif(event_description, '') AS event_description, minutes_affected, impact_bps
FROM fact_buffer_events
