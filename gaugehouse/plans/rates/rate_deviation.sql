WITH patterns AS (
    SELECT process_group, schedule_group || ' ' || shift AS shift_view,
           round_even(avg(COLUMNS('^(.*)_rate$')), 0) AS "\1"
    FROM ${interval_thousandths}
    GROUP BY ALL
)
SELECT process_group, shift_view,
       predicted / 1000 AS predicted_rate, actual / 1000 AS actual_rate, planned / 1000 AS planned_rate,
       printf('%.2f%%', round_even((predicted - actual) * 10000 / nullif(actual, 0), 0)::BIGINT / 100) AS deviation_text
FROM patterns
