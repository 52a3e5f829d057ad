SELECT if(grouping(process_path) = 0, 'by_process', 'total_root_cause') AS sheet, process_path,
       event_cause AS root_cause, coalesce(sum(impact_bps), 0) AS bps
FROM fact_buffer_events
GROUP BY GROUPING SETS ((process_path, event_cause), (event_cause))
