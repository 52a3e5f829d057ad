SELECT * EXCLUDE (fetched_at, response_id)
FROM ${latest_candles}
WHERE close_time >= TIMESTAMP '2026-03-01' - INTERVAL 7 DAY
