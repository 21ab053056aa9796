WITH RECURSIVE hours AS (
    SELECT equipment_id, date_trunc('hour', reading_ts) AS hour_ts, avg(temperature_c) AS degrees
    FROM telemetry
    WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL AND status = 1
        AND temperature_c BETWEEN -10 AND 120
    GROUP BY ALL
), scored AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY equipment_id ORDER BY hour_ts) AS step,
        (degrees - avg(degrees) OVER own) / stddev_samp(degrees) OVER own AS z
    FROM hours
    WINDOW own AS (PARTITION BY equipment_id)
    QUALIFY count(*) OVER own >= 24 AND stddev_samp(degrees) OVER own > 0.001
), walk AS (
    SELECT equipment_id, step, greatest(0, z - 0.5) AS cusum FROM scored WHERE step = 1
    UNION ALL
    SELECT s.equipment_id, s.step, greatest(0, if(cusum > 5, 0, cusum) + z - 0.5)
    FROM walk w JOIN scored s ON s.equipment_id = w.equipment_id AND s.step = w.step + 1
)
SELECT equipment_id, hour_ts, degrees AS mean_temperature_c, cusum
FROM walk JOIN scored USING (equipment_id, step)
WHERE cusum > 5
