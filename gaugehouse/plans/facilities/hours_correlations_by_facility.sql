WITH measures AS (
    SELECT name, place
    FROM unnest(['total_hours'] || ['metric_' || kind || '_hours' FOR kind IN ['a', 'b', 'c', 'd', 'e']])
         WITH ORDINALITY AS listed(name, place)
), bookings AS (
    SELECT facility_id, list_value(*COLUMNS('_hours$')) AS hours FROM fact_performance WHERE facility_id IS NOT NULL
), points AS (
    SELECT facility_id, later.name AS row_measure, earlier.name AS column_measure,
           hours[later.place] + 0 * hours[earlier.place] AS x, hours[earlier.place] + 0 * hours[later.place] AS y
    FROM bookings, measures AS later JOIN measures AS earlier ON earlier.place < later.place
)
SELECT facility_id, row_measure, column_measure, count(x) AS n,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM points
GROUP BY ALL
