-- The histogram of a table observations (x) on a one-row table layout (low, high, bins) of the including query.
WITH widened AS (
    SELECT if(low = high, low - 0.5, low)::DOUBLE AS low, if(low = high, high + 0.5, high)::DOUBLE AS high,
           bins::INT AS bins
    FROM layout
    WHERE low IS NOT NULL
), counts AS (
    SELECT least(floor((x - low) * bins / (high - low)), bins - 1) AS bin, count(*) AS found
    FROM observations JOIN widened ON x BETWEEN low AND high
    GROUP BY ALL
)
SELECT bin::INT AS bin,
       low + bin * (high - low) / bins AS lower_edge, low + (bin + 1) * (high - low) / bins AS upper_edge,
       coalesce(found, 0) AS row_count
FROM (SELECT *, unnest(range(bins)) AS bin FROM widened) LEFT JOIN counts USING (bin)
