WITH entries AS (
    SELECT equipment_id, start_ts, end_ts,
        CASE WHEN isfinite(duration_min) THEN duration_min END AS duration_min
    FROM downtime_events
)
SELECT *, 'incomplete' AS check_name FROM entries
WHERE equipment_id IS NULL OR start_ts IS NULL OR end_ts IS NULL OR duration_min IS NULL
UNION ALL
SELECT *, 'reversed' FROM entries WHERE end_ts < start_ts
UNION ALL
SELECT *, 'wrong_duration' FROM entries
WHERE abs(duration_min - (epoch_us(end_ts) - epoch_us(start_ts)) / 60e6) > 1
UNION ALL
SELECT *, 'overlapping' FROM entries e
WHERE end_ts > start_ts AND 1 < (
    SELECT count(*) FROM entries o
    WHERE o.equipment_id = e.equipment_id AND o.end_ts > o.start_ts
        AND o.start_ts < e.end_ts AND o.end_ts > e.start_ts
)
