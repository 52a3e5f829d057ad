WITH curves AS (
    SELECT process_group, interval_start, round_even(avg(COLUMNS('^(.*_rate)$')), 0) / 1000 AS "\1"
    FROM ${interval_thousandths}
    GROUP BY ALL
)
SELECT * FROM curves UNPIVOT INCLUDE NULLS (rate FOR rate_type IN (predicted_rate, actual_rate, planned_rate))
