WITH facts AS (
    SELECT 'fact_volume' AS table_name, facility_id, metric_date AS starts, NULL::TIMESTAMP AS ends FROM fact_volume
    UNION ALL SELECT 'fact_performance', facility_id, start_time, end_time FROM fact_performance
    UNION ALL SELECT 'fact_quality_events', facility_id, event_date, NULL FROM fact_quality_events
    UNION ALL SELECT 'fact_buffer_events', facility_id, event_start, event_end FROM fact_buffer_events
), counted AS (
    SELECT table_name,
           count(facts.table_name) FILTER (facility_id IS NULL) AS missing_facility,
           count(facility_id) FILTER (facility_id NOT IN (SELECT facility_id FROM dim_facility)) AS unknown_facility,
           count(*) FILTER (facility_id IN (SELECT facility_id FROM dim_facility GROUP BY 1 HAVING count(hub_id) = 0))
               AS no_hub,
           count(facts.table_name) FILTER (starts IS NULL) AS missing_time,
           if(table_name IN ('fact_performance', 'fact_buffer_events'), count(*) FILTER (ends < starts), NULL)
               AS ends_before_start
    FROM unnest(['fact_volume', 'fact_performance', 'fact_quality_events', 'fact_buffer_events']) AS names(table_name)
    LEFT JOIN facts USING (table_name)
    GROUP BY table_name
)
SELECT * FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE table_name) INTO NAME rule VALUE violations)
UNION ALL
SELECT 'fact_quality_events', 'no_status', count(*)
FROM fact_quality_events ANTI JOIN fact_event_status USING (event_id)
UNION ALL
SELECT 'fact_event_status', 'unknown_event', count(*)
FROM fact_event_status ANTI JOIN fact_quality_events USING (event_id)
UNION ALL
SELECT 'dim_facility', 'conflicting_facility', count(*)
FROM dim_facility AS one
SEMI JOIN dim_facility AS other ON one.facility_id = other.facility_id AND one IS DISTINCT FROM other
