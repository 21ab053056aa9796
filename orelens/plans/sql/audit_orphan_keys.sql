WITH mentions AS (
    SELECT 'fact_telemetry' AS table_name, equipment_id FROM telemetry
    UNION ALL SELECT 'fact_downtime', equipment_id FROM downtime_events
    UNION ALL SELECT 'benchmarks', equipment_id FROM equipment_benchmarks
)
SELECT table_name, equipment_id, count(*) AS row_count
FROM mentions ANTI JOIN equipment_metadata USING (equipment_id)
WHERE equipment_id IS NOT NULL
GROUP BY ALL
