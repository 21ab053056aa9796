SELECT reading_ts, equipment_id FROM telemetry GROUP BY ALL HAVING count(*) > 1
