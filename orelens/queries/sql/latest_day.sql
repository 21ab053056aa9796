SELECT max(reading_ts::DATE) AS day FROM telemetry
