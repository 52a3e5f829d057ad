WITH numbers AS (SELECT COLUMNS('_hours$') FROM fact_performance)
SELECT * FROM ${numeric_figures}
