SELECT start_ts::DATE AS day, equipment_id, count(*) AS events,
    sum(duration_min) FILTER (isfinite(duration_min)) AS total_downtime_min
FROM downtime_events
WHERE start_ts IS NOT NULL
GROUP BY ALL
