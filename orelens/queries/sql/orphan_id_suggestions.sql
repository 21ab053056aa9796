WITH mentions AS (
    SELECT equipment_id FROM telemetry
    UNION ALL SELECT equipment_id FROM downtime_events
    UNION ALL SELECT equipment_id FROM equipment_benchmarks
), orphans AS (
    SELECT equipment_id AS orphan_id, count(*) AS row_count
    FROM mentions ANTI JOIN equipment_metadata USING (equipment_id)
    WHERE equipment_id IS NOT NULL
    GROUP BY ALL
), register AS (
    SELECT DISTINCT equipment_id,
        lower(trim(equipment_id, E' \t\r\n' || chr(160))) AS plain,
        (SELECT count(*) FROM telemetry t WHERE t.equipment_id = m.equipment_id) AS readings
    FROM equipment_metadata m
)
SELECT orphan_id, row_count,
    count(equipment_id) AS candidates,
    first(equipment_id ORDER BY readings DESC, equipment_id) AS suggested_id
FROM orphans LEFT JOIN register
    ON plain = lower(trim(orphan_id, E' \t\r\n' || chr(160))) AND plain <> ''
GROUP BY ALL
