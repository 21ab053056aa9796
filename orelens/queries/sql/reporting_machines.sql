SELECT DISTINCT equipment_id, area FROM telemetry
