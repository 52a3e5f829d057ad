WITH cells AS (
    SELECT 'fact_performance' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_performance) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'fact_buffer_events', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_buffer_events)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'companies', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM companies) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, ordinal_position AS position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END
           AS column_type,
       count(cells.column_name) AS row_count, row_count * count(*) OVER (PARTITION BY table_name) AS cell_count,
       count(cell) AS non_null, count(DISTINCT cell) + sign(row_count - non_null) AS distinct_values
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('fact_performance', 'fact_buffer_events', 'companies')
GROUP BY table_name, column_name, ordinal_position, data_type
