-- Basis points for the rows of a table named baseline, which the including query defines.
WITH hours AS (
    SELECT facility_id, CAST(CAST(start_time AS DATE) AS TIMESTAMP) AS snapshot_date, sum(COLUMNS('^metric_'))
    FROM ${work_intervals}
    GROUP BY ALL
), rates AS (
    SELECT baseline.*, if(avg_volume > 0, COLUMNS('^(metric_.)_hours$') * 10000 / avg_volume, 0) AS "\1_bps"
    FROM baseline LEFT JOIN hours USING (facility_id, snapshot_date)
)
SELECT *, metric_a_bps + metric_b_bps + metric_c_bps + metric_d_bps + metric_e_bps AS total_bps FROM rates
