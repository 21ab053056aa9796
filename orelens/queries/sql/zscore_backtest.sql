WITH sensors (sensor, low, high) AS (
    VALUES ('throughput_tph', 0, 1000), ('power_kw', 0, 5000),
        ('temperature_c', -10, 120), ('pressure_kpa', 0, 500)
), tracks AS (
    SELECT sensor, unnest([2, 3, 4, 5]) AS threshold FROM sensors
), used AS (
    SELECT equipment_id, reading_ts, sensor, value
    FROM (
        UNPIVOT telemetry ON throughput_tph, power_kw, temperature_c, pressure_kpa
        INTO NAME sensor VALUE value
    ) JOIN sensors USING (sensor)
    WHERE status = 1 AND value BETWEEN low AND high
), baselines AS (
    SELECT equipment_id, sensor, avg(value) AS mean, stddev_samp(value) AS deviation
    FROM used WHERE reading_ts < '2024-03-07'
    GROUP BY ALL HAVING count(*) >= 30 AND min(value) < max(value)
), alarms AS (
    SELECT DISTINCT equipment_id, sensor, threshold, reading_ts
    FROM used JOIN baselines USING (equipment_id, sensor) JOIN tracks USING (sensor)
    WHERE reading_ts >= '2024-03-07' AND abs(value - mean) > threshold * deviation
), stops AS (
    SELECT DISTINCT equipment_id, sensor, threshold, start_ts
    FROM downtime_events JOIN baselines USING (equipment_id) JOIN tracks USING (sensor)
    WHERE start_ts >= '2024-03-07'
), warnings AS (
    SELECT * FROM alarms JOIN stops USING (equipment_id, sensor, threshold)
    WHERE start_ts > reading_ts AND start_ts <= reading_ts + INTERVAL 2 HOUR
), leads AS (
    SELECT equipment_id, sensor, threshold, start_ts,
        max(date_diff('microsecond', reading_ts, start_ts)) / 60e6 AS lead_min
    FROM warnings GROUP BY ALL
), counted AS (
    SELECT sensor, threshold, 'alarm' AS kind FROM alarms
    UNION ALL BY NAME SELECT sensor, threshold, 'stop' AS kind FROM stops
    UNION ALL BY NAME SELECT DISTINCT * EXCLUDE (start_ts), 'true alarm' AS kind FROM warnings
    UNION ALL BY NAME SELECT sensor, threshold, lead_min FROM leads
)
SELECT sensor, threshold,
    count(*) FILTER (kind = 'alarm') AS alarms,
    count(*) FILTER (kind = 'true alarm') AS true_alarms,
    count(*) FILTER (kind = 'stop') AS stops,
    count(lead_min) AS warned_stops,
    avg(lead_min) AS mean_lead_min
FROM tracks LEFT JOIN counted USING (sensor, threshold)
GROUP BY ALL
