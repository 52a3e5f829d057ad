WITH observations AS (SELECT l_quantity AS x FROM lineitem),
     layout AS (SELECT min(x) AS low, max(x) AS high, 30 AS bins FROM observations)
SELECT * FROM ${binned_counts}
