WITH observations AS (SELECT if(gluc = 1, 0, 1)::DOUBLE AS box, if(cholesterol = 1, 0, 1) AS value FROM health_survey)
SELECT 'cholesterol_by_gluc' AS chart, box AS x, * EXCLUDE (box, mean) FROM ${box_figures}
UNION ALL BY NAME
SELECT 'weight_counts' AS chart, weight AS x, count(*) AS n FROM health_survey WHERE weight IS NOT NULL GROUP BY weight
