SELECT band, count(score) AS row_count
FROM (VALUES ('Negative', 1, 5), ('Neutral', 6, 8), ('Positive', 9, 10)) AS bands(band, low, high)
LEFT JOIN health_survey ON score BETWEEN low AND high
GROUP BY band
