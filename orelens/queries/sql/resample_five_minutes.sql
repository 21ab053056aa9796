WITH slots AS (
    SELECT equipment_id, time_bucket(INTERVAL 5 MINUTE, reading_ts) AS slot_ts,
        count(*) AS own_rows,
        avg(throughput_tph) FILTER (throughput_tph BETWEEN 0 AND 1000) AS tph,
        avg(power_kw) FILTER (power_kw BETWEEN 0 AND 5000) AS kw
    FROM telemetry
    WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT equipment_id, day + INTERVAL 5 MINUTE * unnest(range(288)) AS slot_ts
    FROM (SELECT DISTINCT equipment_id, slot_ts::DATE AS day FROM slots)
)
SELECT equipment_id, slot_ts, coalesce(own_rows, 0) AS readings,
    last_value(tph IGNORE NULLS) OVER reach AS throughput_tph,
    last_value(kw IGNORE NULLS) OVER reach AS power_kw,
    (tph IS NULL AND throughput_tph IS NOT NULL) OR (kw IS NULL AND power_kw IS NOT NULL)
        AS is_filled
FROM grid LEFT JOIN slots USING (equipment_id, slot_ts)
WINDOW reach AS (PARTITION BY equipment_id ORDER BY slot_ts RANGE INTERVAL 30 MINUTE PRECEDING)
