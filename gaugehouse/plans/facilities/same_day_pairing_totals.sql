WITH pairs AS (SELECT * FROM ${weekday_pairs} WHERE start_time::DATE = event_start::DATE)
SELECT * FROM ${pair_totals}
