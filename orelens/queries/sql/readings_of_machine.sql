SELECT * REPLACE (
    CASE WHEN NOT isnan(throughput_tph) THEN throughput_tph END AS throughput_tph,
    CASE WHEN NOT isnan(power_kw) THEN power_kw END AS power_kw,
    CASE WHEN NOT isnan(temperature_c) THEN temperature_c END AS temperature_c,
    CASE WHEN NOT isnan(pressure_kpa) THEN pressure_kpa END AS pressure_kpa
)
FROM telemetry
WHERE equipment_id = (
    SELECT equipment_id FROM telemetry WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL
    GROUP BY reading_ts::DATE, equipment_id
    ORDER BY count(*) DESC, reading_ts::DATE, equipment_id LIMIT 1
)
