-- The summary of each column of a table named texts, which the including query defines.
WITH counted AS (
    SELECT column_name, cell, count(cell) AS found
    FROM (SELECT texts.* FROM (SELECT 1) LEFT JOIN texts ON true)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, sum(found)::BIGINT AS n, count(cell) AS distinct_values,
       first(cell ORDER BY found DESC, cell) AS top_value, nullif(max(found), 0) AS top_count
FROM counted
GROUP BY column_name
