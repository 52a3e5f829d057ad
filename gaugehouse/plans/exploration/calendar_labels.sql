SELECT event_id, strftime(event_date, '%Y/%m/%d') AS date_text, strftime(event_date, '%H:%M') AS time_text,
       monthname(event_date) AS month_name, dayname(event_date) AS weekday_name, week(event_date)::INT AS iso_week,
       strftime(event_date, '%Y-W%V') AS week_label, strftime(event_date, '%Y-%m') AS month_label,
       year(event_date) || '-Q' || quarter(event_date) AS quarter_label,
       floor(epoch(event_date))::BIGINT AS epoch_seconds, event_date::DATE AS rebuilt_date
FROM fact_quality_events
