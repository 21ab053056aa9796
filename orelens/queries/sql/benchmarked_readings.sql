WITH readings AS (
    SELECT * REPLACE (
        CASE WHEN NOT isnan(throughput_tph) THEN throughput_tph END AS throughput_tph,
        CASE WHEN NOT isnan(power_kw) THEN power_kw END AS power_kw,
        CASE WHEN NOT isnan(temperature_c) THEN temperature_c END AS temperature_c,
        CASE WHEN NOT isnan(pressure_kpa) THEN pressure_kpa END AS pressure_kpa
    )
    FROM telemetry
), thresholds AS (
    SELECT equipment_id,
        CASE WHEN isfinite(min_throughput_tph) THEN min_throughput_tph END AS min_throughput_tph,
        CASE WHEN isfinite(max_specific_energy_kwhpt) THEN max_specific_energy_kwhpt END
            AS max_specific_energy_kwhpt
    FROM equipment_benchmarks
)
SELECT equipment_id, readings.* EXCLUDE (equipment_id), thresholds.* EXCLUDE (equipment_id)
FROM readings JOIN thresholds USING (equipment_id)
WHERE min_throughput_tph IS NOT NULL AND max_specific_energy_kwhpt IS NOT NULL
