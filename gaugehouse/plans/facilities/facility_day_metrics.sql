SELECT facility_id, date, week(date)::INT AS week_number, year(date)::INT AS year,
       coalesce(country_code, region_code) AS region, COLUMNS('_bps$'), total_buffer_hours, total_event_units
FROM (SELECT *, snapshot_date::DATE AS date FROM ${performance_bps}) AS speed
FULL JOIN ${buffer_hours} AS cost USING (facility_id, date)
FULL JOIN ${approved_quality_units} AS quality USING (facility_id, date)
