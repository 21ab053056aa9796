SELECT DISTINCT reading_ts, reading_ts::VARCHAR AS reading_text
FROM telemetry
WHERE reading_ts IS NOT NULL
