-- The volume rows that count processed units.
SELECT * EXCLUDE metric_type FROM fact_volume WHERE metric_type = 'type.category.subcategory'
