SELECT reading_ts::DATE AS day, equipment_id, count(*) FILTER (status = 1) AS running_readings
FROM telemetry
WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL
GROUP BY ALL
