SELECT start_ts::DATE AS day, equipment_id, count(*) AS events,
    coalesce(sum(duration_min) FILTER (isfinite(duration_min)), 0) AS total_downtime_min
FROM downtime_events
WHERE start_ts IS NOT NULL AND equipment_id IS NOT NULL
GROUP BY ALL
