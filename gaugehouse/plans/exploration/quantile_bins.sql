SELECT event_id, event_units,
       CASE WHEN event_units <= edges[1] THEN 'low' WHEN event_units <= edges[2] THEN 'mid_low'
            WHEN event_units <= edges[3] THEN 'mid_high' WHEN event_units > edges[3] THEN 'high' END AS size_bin
FROM (SELECT *, quantile_cont(event_units, [0.25, 0.5, 0.75]) OVER () AS edges FROM fact_quality_events)
