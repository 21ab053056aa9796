WITH readings AS (SELECT reading_ts, equipment_id FROM telemetry)
SELECT DISTINCT 'fact_telemetry' AS table_name,
    coalesce(reading_ts::VARCHAR, 'null') || '|' || coalesce(equipment_id, 'null') AS record_key,
    'duplicate_key' AS check_name, 'FAIL' AS check_result, 'HIGH' AS severity
FROM (SELECT reading_ts, equipment_id FROM readings GROUP BY ALL HAVING count(*) > 1)
