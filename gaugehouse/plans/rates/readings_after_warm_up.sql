SELECT line_id, export_file, interval_start_at AS interval_start,
       CASE WHEN clock BETWEEN '08:00' AND '10:34' THEN 'P1'
            WHEN clock BETWEEN '11:00' AND '14:34' THEN 'P2'
            WHEN clock BETWEEN '15:00' AND '18:34' THEN 'P3'
            WHEN clock BETWEEN '18:35' AND '20:04' THEN 'P4'
            WHEN clock NOT BETWEEN '01:50' AND '20:29' THEN 'P5'
            WHEN clock BETWEEN '02:15' AND '05:04' THEN 'P6' END AS period,
       CASE WHEN clock BETWEEN '08:00' AND '18:29' THEN 'Day'
            WHEN clock NOT BETWEEN '05:00' AND '18:59' THEN 'Night' END AS shift,
       planned_exact / 1e9 AS planned_rate, actual_exact / 1e9 AS actual_rate
FROM (SELECT *, strftime(interval_start_at, '%H:%M') AS clock FROM ${parsed_lines})
QUALIFY row_number() OVER (PARTITION BY export_file ORDER BY line_id) > 5
