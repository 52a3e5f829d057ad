WITH incidents AS MATERIALIZED (SELECT *, row_number() OVER () AS incident FROM ${approved_events})
SELECT event_id, incidents.facility_id, event_date, event_units, count(start_time) AS running_downtimes,
       first(process_name ORDER BY start_time DESC, process_name NULLS LAST) AS process_name,
       max(start_time) AS downtime_start
FROM incidents
LEFT JOIN ${work_intervals} AS downtimes
       ON downtimes.facility_id = incidents.facility_id AND start_time <= event_date AND event_date < end_time
GROUP BY incident, event_id, incidents.facility_id, event_date, event_units
