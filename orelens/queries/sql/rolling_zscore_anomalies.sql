WITH scored AS (
    SELECT equipment_id, reading_ts, temperature_c,
        count(*) OVER past AS baseline_rows,
        avg(temperature_c) OVER past AS baseline_mean,
        stddev_samp(temperature_c) OVER past AS baseline_std
    FROM telemetry
    WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL AND status = 1
        AND temperature_c BETWEEN -10 AND 120
    WINDOW past AS (
        PARTITION BY equipment_id ORDER BY reading_ts
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )
)
SELECT *, (temperature_c - baseline_mean) / baseline_std AS z_score
FROM scored
WHERE baseline_rows >= 12 AND baseline_std > 0.001 AND abs(round(z_score, 6)) > 3
