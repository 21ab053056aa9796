WITH readings AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(throughput_tph) THEN throughput_tph END AS throughput_tph,
        CASE WHEN isfinite(power_kw) THEN power_kw END AS power_kw
    ), reading_ts::DATE AS day
    FROM telemetry
    WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL
)
SELECT day, equipment_id, count(*) AS readings,
    100 * count(*) FILTER (status = 1) / count(*) AS utilization_pct,
    avg(throughput_tph) AS avg_tph,
    sum(throughput_tph) * (5 / 60) AS total_tons,
    sum(power_kw) * (5 / 60) AS total_kwh,
    sum(power_kw) / nullif(sum(throughput_tph), 0) AS specific_energy_kwhpt
FROM readings
GROUP BY ALL
