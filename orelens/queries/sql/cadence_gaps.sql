WITH times AS (
    SELECT DISTINCT equipment_id, reading_ts
    FROM telemetry WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL
), pairs AS (
    SELECT equipment_id,
        lag(reading_ts) OVER (PARTITION BY equipment_id ORDER BY reading_ts) AS gap_start,
        reading_ts AS gap_end
    FROM times
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 AS gap_min,
    ceil(gap_min / 5)::BIGINT - 1 AS missed_readings
FROM pairs
WHERE gap_min > 5
