WITH days AS (
    SELECT reading_ts::DATE AS day, equipment_id,
        sum(throughput_tph) FILTER (isfinite(throughput_tph)) * (5 / 60) AS total_tons,
        sum(power_kw) FILTER (isfinite(power_kw)) * (5 / 60) AS total_kwh
    FROM telemetry
    WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL
    GROUP BY ALL
)
SELECT day, equipment_id, total_kwh / nullif(total_tons, 0) AS specific_energy_kwhpt FROM days
