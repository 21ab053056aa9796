SELECT reading_ts::DATE AS day, equipment_id,
    avg(throughput_tph) FILTER (isfinite(throughput_tph)) AS avg_tph
FROM telemetry
WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL
GROUP BY ALL
