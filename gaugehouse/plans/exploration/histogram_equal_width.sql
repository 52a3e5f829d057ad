WITH observations AS (SELECT minutes_affected AS x FROM fact_buffer_events),
     layout AS (SELECT min(x) AS low, max(x) AS high, 30 AS bins FROM observations)
SELECT * FROM ${binned_counts}
