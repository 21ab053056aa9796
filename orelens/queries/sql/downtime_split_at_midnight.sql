WITH days AS (
    SELECT *, unnest(range(date_trunc('day', start_ts), end_ts, INTERVAL 1 DAY)) AS midnight
    FROM downtime_events
    WHERE end_ts > start_ts
)
SELECT equipment_id, reason, start_ts, midnight::DATE AS day,
    greatest(start_ts, midnight) AS piece_start,
    least(end_ts, midnight + INTERVAL 1 DAY) AS piece_end,
    (epoch_us(piece_end) - epoch_us(piece_start)) / 60e6 AS piece_min
FROM days
