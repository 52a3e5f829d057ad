WITH sizes AS (
    SELECT 'companies' AS table_name, count(*) AS all_rows, list_value(UNPACK(count(COLUMNS(*)))) AS present,
           (SELECT count(*) FROM companies WHERE COLUMNS(*) IS NOT NULL) AS complete_rows
    FROM companies
    UNION ALL SELECT 'rate_exports', count(*), list_value(UNPACK(count(COLUMNS(*)))),
           (SELECT count(*) FROM rate_exports WHERE COLUMNS(*) IS NOT NULL)
    FROM rate_exports
    UNION ALL SELECT 'price_responses', count(*), list_value(UNPACK(count(COLUMNS(*)))),
           (SELECT count(*) FROM price_responses WHERE COLUMNS(*) IS NOT NULL)
    FROM price_responses
)
SELECT table_name, strategy, string_agg(column_name, ',' ORDER BY ordinal_position) AS kept_columns,
       max(if(strategy = 'rows', complete_rows, all_rows)) AS row_count, row_count * count(*) AS cell_count
FROM sizes JOIN information_schema.columns USING (table_name), unnest(['rows', 'columns']) AS strategies(strategy)
WHERE strategy = 'rows' OR present[ordinal_position] = all_rows
GROUP BY table_name, strategy
