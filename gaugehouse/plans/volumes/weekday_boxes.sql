WITH observations AS (
    SELECT {weekday_number: isodow(metric_date)::INT, weekday: dayname(metric_date)} AS box, volume_metric AS value
    FROM ${unit_counts}
    WHERE metric_date IS NOT NULL
)
SELECT box.*, * EXCLUDE box FROM ${box_figures}
