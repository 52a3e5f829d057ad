SELECT (row_number() OVER (ORDER BY volume_metric DESC, facility_id, metric_date))::INT AS position, *
FROM ${unit_counts}
WHERE volume_metric IS NOT NULL
QUALIFY position <= 10
