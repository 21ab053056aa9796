SELECT day, day = max(day) OVER () AS is_latest
FROM (SELECT DISTINCT reading_ts::DATE AS day FROM telemetry WHERE reading_ts IS NOT NULL)
