SELECT if(grouping(process_name) = 0, 'process', 'process_group') AS level, process_group, process_name,
       count(*) AS intervals, coalesce(sum(total_hours), 0) AS hours
FROM ${work_intervals}
GROUP BY process_group, ROLLUP (process_name)
