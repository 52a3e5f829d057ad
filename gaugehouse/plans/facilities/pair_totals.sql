-- Weekday totals over a table named pairs, which the including query defines.
WITH weekdays AS (
    SELECT weekday, count(*) AS pairs, count(DISTINCT facility_id) AS facilities,
           coalesce(fsum(COLUMNS('^(metric_[a-d]_hours|minutes_affected)$')), 0) AS "\1"
    FROM pairs
    GROUP BY weekday
)
SELECT weekday, measure, total, pairs, facilities
FROM (UNPIVOT weekdays ON COLUMNS('^m') INTO NAME measure VALUE total)
