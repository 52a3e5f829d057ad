WITH totals AS (
    SELECT process_group, coalesce(sum(COLUMNS('^(.*_hours)$')), 0) AS "\1"
    FROM fact_performance
    WHERE process_group IS NOT NULL
    GROUP BY process_group
)
SELECT * FROM (UNPIVOT totals ON COLUMNS('_hours$') INTO NAME measure VALUE total)
