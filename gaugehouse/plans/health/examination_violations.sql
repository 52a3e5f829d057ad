SELECT person_id, rule, height, weight, ap_hi, ap_lo
FROM health_survey, LATERAL (VALUES
    ('pressures_swapped', ap_lo > ap_hi),
    ('height_out_of_range', height NOT BETWEEN 100 AND 230),
    ('weight_out_of_range', weight NOT BETWEEN 30 AND 300),
    ('ap_hi_out_of_range', ap_hi NOT BETWEEN 60 AND 260),
    ('ap_lo_out_of_range', ap_lo NOT BETWEEN 30 AND 180)
) AS rules(rule, broken)
WHERE broken
