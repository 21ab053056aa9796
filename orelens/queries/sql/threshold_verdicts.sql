WITH readings AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(throughput_tph) THEN throughput_tph END AS throughput_tph,
        CASE WHEN isfinite(power_kw) THEN power_kw END AS power_kw
    ), reading_ts::DATE AS day
    FROM telemetry
), thresholds AS (
    SELECT equipment_id,
        CASE WHEN isfinite(min_throughput_tph) THEN min_throughput_tph END AS min_throughput_tph,
        CASE WHEN isfinite(max_specific_energy_kwhpt) THEN max_specific_energy_kwhpt END
            AS max_specific_energy_kwhpt
    FROM equipment_benchmarks
), days AS (
    SELECT day, equipment_id, avg(throughput_tph) AS avg_tph,
        sum(power_kw) / nullif(sum(throughput_tph), 0) AS specific_energy_kwhpt
    FROM readings
    WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL
    GROUP BY ALL
)
SELECT DISTINCT days.*, min_throughput_tph, max_specific_energy_kwhpt,
    coalesce(avg_tph >= min_throughput_tph, false) AS meets_min_throughput,
    coalesce(specific_energy_kwhpt <= max_specific_energy_kwhpt, false) AS meets_max_specific_energy
FROM days LEFT JOIN thresholds USING (equipment_id)
