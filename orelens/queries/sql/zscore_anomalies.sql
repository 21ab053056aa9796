WITH scored AS (
    SELECT equipment_id, reading_ts, sensor, value AS sensor_value,
        avg(value) OVER own AS baseline_mean, stddev_samp(value) OVER own AS baseline_std
    FROM telemetry
    UNPIVOT (value FOR sensor IN (throughput_tph, power_kw, temperature_c, pressure_kpa))
    WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL AND status = 1
        AND CASE sensor
            WHEN 'throughput_tph' THEN value BETWEEN 0 AND 1000
            WHEN 'power_kw' THEN value BETWEEN 0 AND 5000
            WHEN 'temperature_c' THEN value BETWEEN -10 AND 120
            ELSE value BETWEEN 0 AND 500
        END
    WINDOW own AS (PARTITION BY equipment_id, sensor)
    QUALIFY min(value) OVER own < max(value) OVER own
)
SELECT *, (sensor_value - baseline_mean) / baseline_std AS z_score
FROM scored
WHERE abs(z_score) > 3
