WITH readings AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(throughput_tph) THEN throughput_tph END AS throughput_tph,
        CASE WHEN isfinite(power_kw) THEN power_kw END AS power_kw
    ), reading_ts::DATE AS day
    FROM telemetry
)
SELECT reading_ts, equipment_id, throughput_tph, power_kw, status,
    throughput_tph * (5 / 60) AS tons, power_kw * (5 / 60) AS kwh
FROM readings
