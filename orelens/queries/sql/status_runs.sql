WITH states AS (
    SELECT equipment_id, reading_ts, max(status) AS status
    FROM telemetry
    WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL AND status IN (0, 1)
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY equipment_id ORDER BY reading_ts)
        - row_number() OVER (PARTITION BY equipment_id, status ORDER BY reading_ts) AS run
    FROM states
)
SELECT equipment_id, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts, status,
    count(*) AS samples,
    lead(min(reading_ts)) OVER (PARTITION BY equipment_id ORDER BY min(reading_ts)) AS next_ts
FROM numbered
GROUP BY equipment_id, status, run
