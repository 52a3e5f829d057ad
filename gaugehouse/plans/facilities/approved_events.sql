-- The distinct rows of the quality events that were ever approved.
SELECT DISTINCT *, CAST(event_date AS DATE) AS date
FROM fact_quality_events
WHERE event_date >= TIMESTAMP '2024-12-31'
  AND event_id IN (SELECT event_id FROM fact_event_status WHERE status = 'approved')
