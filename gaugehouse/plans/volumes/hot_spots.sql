SELECT (row_number() OVER (ORDER BY count(*) DESC, facility_id))::INT AS position, facility_id, count(*) AS row_count
FROM ${unit_counts}
WHERE facility_id IS NOT NULL
GROUP BY facility_id
QUALIFY position <= 40
