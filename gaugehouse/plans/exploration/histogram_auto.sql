WITH observations AS (SELECT year_founded::DOUBLE AS x FROM companies), layout AS (
    SELECT min(x) AS low, max(x) AS high, nullif(quantile_cont(x, 0.75) - quantile_cont(x, 0.25), 0) AS spread,
           least(2 * spread / cbrt(count(x)), (high - low) / (log2(nullif(count(x), 0)) + 1)) AS width,
           if(low = high, 1, ceil((high - low) / width)) AS bins
    FROM observations
)
SELECT * FROM ${binned_counts}
