SELECT reading_ts, equipment_id,
    coalesce(reading_ts::VARCHAR, 'null') || '|' || coalesce(equipment_id, 'null') AS record_key
FROM telemetry
