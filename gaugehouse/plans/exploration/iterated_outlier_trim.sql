WITH RECURSIVE trimmed AS (
    SELECT process_path, 0 AS rounds, list(minutes_affected) AS remaining, count(*) AS n
    FROM fact_buffer_events
    WHERE minutes_affected IS NOT NULL
    GROUP BY process_path
    UNION ALL
    SELECT process_path, rounds + 1, inside, n
    FROM (
        SELECT *, [x FOR x IN remaining IF x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)] AS inside
        FROM (
            SELECT *, list_aggregate(remaining, 'quantile_cont', 0.25) AS q1,
                      list_aggregate(remaining, 'quantile_cont', 0.75) AS q3
            FROM trimmed
        )
    )
    WHERE len(inside) < len(remaining)
)
SELECT process_path, rounds, len(remaining) AS kept, n - kept AS removed,
       list_min(remaining) AS kept_min, list_max(remaining) AS kept_max, list_avg(remaining) AS kept_mean
FROM trimmed
QUALIFY rounds = max(rounds) OVER (PARTITION BY process_path)
