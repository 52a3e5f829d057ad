SELECT process_group, trim(shift, E' \t\n\r') AS shift, count(*) AS row_count,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM rate_exports
WHERE regexp_full_match(process_group, 'PROCESS_[A-D]')
  AND trim(shift, E' \t\n\r') IN ('Day', 'Night')
  AND planned_rate IS DISTINCT FROM 'null'
GROUP BY ALL
