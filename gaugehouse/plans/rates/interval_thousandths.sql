-- Each mean rate per process, schedule group, shift and interval, in whole thousandths rounded half to even.
WITH lines AS (
    SELECT process_group,
           CASE WHEN lower(trim(dow, E' \t\n\r')) IN ('sun', 'mon', 'tue') THEN 'Front End'
                WHEN lower(trim(dow, E' \t\n\r')) = 'wed' THEN 'Midweek'
                WHEN lower(trim(dow, E' \t\n\r')) IN ('thu', 'fri', 'sat') THEN 'Back End'
                ELSE 'unknown' END AS schedule_group,
           trim(shift, E' \t\n\r') AS shift,
           strftime(interval_start_at, '%H:%M GMT') AS interval_start,
           strftime(interval_end_at, '%H:%M GMT') AS interval_end,
           COLUMNS('_exact$')
    FROM ${parsed_lines}
    WHERE regexp_full_match(process_group, 'PROCESS_[A-D]')
)
SELECT process_group, schedule_group, shift, interval_start, interval_end,
       round_even(sum(COLUMNS('^(.*)_exact$')) / (count(COLUMNS('^(.*)_exact$')) * 1000000), 0) AS "\1_rate"
FROM lines
WHERE shift <> '' AND interval_start IS NOT NULL AND interval_end IS NOT NULL
GROUP BY ALL
