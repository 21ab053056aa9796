WITH stops AS (
    SELECT DISTINCT equipment_id, start_ts
    FROM downtime_events WHERE equipment_id IS NOT NULL AND start_ts IS NOT NULL
), moments AS (
    SELECT equipment_id, reading_ts,
        avg(throughput_tph) FILTER (isfinite(throughput_tph)) AS throughput_tph,
        avg(power_kw) FILTER (isfinite(power_kw)) AS power_kw,
        avg(temperature_c) FILTER (isfinite(temperature_c)) AS temperature_c,
        avg(pressure_kpa) FILTER (isfinite(pressure_kpa)) AS pressure_kpa
    FROM telemetry WHERE status = 1 GROUP BY ALL
)
SELECT s.*, m.* EXCLUDE (equipment_id)
FROM stops s LEFT JOIN moments m ON m.equipment_id = s.equipment_id
    AND reading_ts < start_ts AND reading_ts >= start_ts - INTERVAL 60 MINUTE
QUALIFY row_number() OVER (PARTITION BY s.equipment_id, start_ts ORDER BY reading_ts DESC) = 1
