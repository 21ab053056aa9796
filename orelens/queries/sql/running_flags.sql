SELECT reading_ts, equipment_id, status, coalesce(status = 1, false)::INT AS running FROM telemetry
