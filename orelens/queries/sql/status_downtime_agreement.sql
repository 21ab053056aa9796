WITH cases AS (
    SELECT reading_ts::DATE AS day, equipment_id, coalesce(status = 1, false) AS running,
        EXISTS (
            FROM downtime_events e
            WHERE e.equipment_id = t.equipment_id AND start_ts <= reading_ts AND reading_ts < end_ts
        ) AS covered
    FROM telemetry t
    WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL
)
SELECT day, equipment_id,
    count(*) FILTER (running AND covered) AS running_logged,
    count(*) FILTER (running AND NOT covered) AS running_unlogged,
    count(*) FILTER (NOT running AND covered) AS stopped_logged,
    count(*) FILTER (NOT running AND NOT covered) AS stopped_unlogged
FROM cases
GROUP BY ALL
