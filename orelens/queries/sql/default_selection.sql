SELECT (SELECT max(reading_ts)::DATE FROM telemetry) AS day,
    (SELECT min(equipment_id) FROM equipment_metadata) AS equipment_id
