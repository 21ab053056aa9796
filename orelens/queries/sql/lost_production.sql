WITH intervals AS (
    SELECT * FROM downtime_events WHERE equipment_id IS NOT NULL AND end_ts > start_ts
), openings AS (
    SELECT DISTINCT equipment_id, start_ts AS outage_start
    FROM intervals e
    WHERE NOT EXISTS (
        FROM intervals o
        WHERE o.equipment_id = e.equipment_id AND o.start_ts < e.start_ts AND o.end_ts >= e.start_ts
    )
), outages AS (
    SELECT e.equipment_id, outage_start, max(end_ts) AS outage_end,
        (epoch_us(max(end_ts)) - epoch_us(outage_start)) / 60e6 AS outage_min,
        count(*) AS events
    FROM intervals e
    ASOF JOIN openings o ON e.equipment_id = o.equipment_id AND e.start_ts >= o.outage_start
    GROUP BY e.equipment_id, outage_start
), days AS (
    SELECT *, unnest(range(date_trunc('day', outage_start), outage_end, INTERVAL 1 DAY)) AS midnight
    FROM outages
), down AS (
    SELECT midnight::DATE AS day, equipment_id,
        sum(epoch_us(least(outage_end, midnight + INTERVAL 1 DAY))
            - epoch_us(greatest(outage_start, midnight))) / 60e6 AS down_min
    FROM days
    GROUP BY ALL
), normal AS (
    SELECT equipment_id, avg(throughput_tph) AS normal_tph
    FROM telemetry WHERE status = 1 AND throughput_tph BETWEEN 0 AND 1000 GROUP BY ALL
)
SELECT down.*, normal_tph, down_min / 60 * normal_tph AS lost_tons
FROM down LEFT JOIN normal USING (equipment_id)
