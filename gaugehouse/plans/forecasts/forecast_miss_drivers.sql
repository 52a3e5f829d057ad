WITH stops AS ${downtime_events}, quality AS ${approved_quality_units}, loads AS (
    SELECT region, forecast_a_alignment_status AS status,
           (SELECT coalesce(sum(total_hours), 0) FROM stops
            WHERE stops.facility_id = days.facility_id AND event_date = forecast_date) AS hours,
           (SELECT coalesce(sum(total_event_units), 0) FROM quality
            WHERE quality.facility_id = days.facility_id AND date = forecast_date) AS units
    FROM ${forecast_accuracy} AS days
)
SELECT region, status, count(*) AS facility_days, avg(hours) AS mean_downtime_hours, avg(units) AS mean_incident_units,
       100 * avg((units > 0)::INT) AS incident_day_pct
FROM loads
GROUP BY ALL
