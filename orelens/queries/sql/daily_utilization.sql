SELECT reading_ts::DATE AS day, equipment_id,
    100 * count(*) FILTER (status = 1) / count(*) AS utilization_pct
FROM telemetry
WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL
GROUP BY ALL
