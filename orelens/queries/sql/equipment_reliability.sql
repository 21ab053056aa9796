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
), spaced AS (
    SELECT *, lag(outage_end) OVER (PARTITION BY equipment_id ORDER BY outage_start) AS up_since
    FROM outages
)
SELECT equipment_id, count(*) AS outages, avg(outage_min) AS mttr_min,
    median(outage_min) AS median_repair_min,
    avg((epoch_us(outage_start) - epoch_us(up_since)) / 60e6) AS mtbf_min,
    100 * mtbf_min / (mtbf_min + mttr_min) AS availability_pct
FROM spaced
GROUP BY equipment_id
