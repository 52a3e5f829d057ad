SELECT 'Q' || quarter(event_date) AS quarter, year(event_date)::INT AS year,
       coalesce(sum(event_units), 0)::BIGINT AS sum_units, avg(event_units) AS mean_units, max(event_units) AS max_units
FROM fact_quality_events
WHERE event_date IS NOT NULL
GROUP BY ALL
