WITH readings AS (
    SELECT * REPLACE (
        CASE WHEN NOT isnan(throughput_tph) THEN throughput_tph END AS throughput_tph,
        CASE WHEN NOT isnan(power_kw) THEN power_kw END AS power_kw,
        CASE WHEN NOT isnan(temperature_c) THEN temperature_c END AS temperature_c,
        CASE WHEN NOT isnan(pressure_kpa) THEN pressure_kpa END AS pressure_kpa
    )
    FROM telemetry
)
SELECT *, count(*) OVER (PARTITION BY reading_ts, equipment_id) > 1 AS is_duplicate FROM readings
