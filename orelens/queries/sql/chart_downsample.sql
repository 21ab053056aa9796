SELECT equipment_id, sensor, date_trunc('hour', reading_ts) AS hour_ts, count(*) AS samples,
    first(value ORDER BY reading_ts, value DESC) AS first_value,
    first(value ORDER BY reading_ts DESC, value DESC) AS last_value,
    min(value) AS min_value,
    first(reading_ts ORDER BY value, reading_ts) AS min_ts,
    max(value) AS max_value,
    first(reading_ts ORDER BY value DESC, reading_ts) AS max_ts
FROM telemetry UNPIVOT (value FOR sensor IN (throughput_tph, power_kw))
WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL AND isfinite(value)
GROUP BY ALL
