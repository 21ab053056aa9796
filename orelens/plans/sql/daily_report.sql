WITH readings AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(throughput_tph) THEN throughput_tph END AS throughput_tph,
        CASE WHEN isfinite(power_kw) THEN power_kw END AS power_kw
    ), reading_ts::DATE AS day
    FROM telemetry
    WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL
)
SELECT day, reading_ts, equipment_id, throughput_tph, power_kw, status,
    throughput_tph * (5 / 60) AS tons, power_kw * (5 / 60) AS kwh,
    sum(kwh) OVER recent / nullif(sum(tons) OVER recent, 0) AS roll_spec_energy_kwhpt
FROM readings
WHERE equipment_id IN (SELECT equipment_id FROM equipment_metadata)
WINDOW recent AS (
    PARTITION BY day, equipment_id
    ORDER BY reading_ts, throughput_tph NULLS FIRST, power_kw NULLS FIRST, status NULLS FIRST
    ROWS 11 PRECEDING
)
