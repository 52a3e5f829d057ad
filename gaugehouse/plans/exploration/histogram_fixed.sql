WITH observations AS (SELECT weight AS x FROM health_survey), layout AS (SELECT 40 AS low, 100 AS high, 12 AS bins)
SELECT * FROM ${binned_counts}
