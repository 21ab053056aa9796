WITH signal AS (
    SELECT equipment_id, sensor, reading_ts, max(value) AS stuck_value
    FROM telemetry
    UNPIVOT (value FOR sensor IN (throughput_tph, power_kw, temperature_c, pressure_kpa))
    WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL AND status = 1 AND isfinite(value)
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY equipment_id, sensor ORDER BY reading_ts)
        - row_number() OVER (PARTITION BY equipment_id, sensor, stuck_value ORDER BY reading_ts)
        AS run
    FROM signal
)
SELECT equipment_id, sensor, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts, stuck_value,
    count(*) AS samples
FROM numbered
WHERE stuck_value <> 0
GROUP BY equipment_id, sensor, stuck_value, run
HAVING count(*) >= 12
