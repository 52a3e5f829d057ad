SELECT concat(*COLUMNS(*)) AS pattern, list_sum(list_value(*COLUMNS(*)))::INT AS missing_columns, count(*) AS row_count
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM fact_performance)
GROUP BY ALL
