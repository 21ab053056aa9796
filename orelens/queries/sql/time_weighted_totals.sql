WITH samples AS (
    SELECT equipment_id, reading_ts,
        avg(throughput_tph) FILTER (throughput_tph BETWEEN 0 AND 1000) AS tph,
        avg(power_kw) FILTER (power_kw BETWEEN 0 AND 5000) AS kw
    FROM telemetry
    WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL
    GROUP BY ALL
), spaced AS (
    SELECT *, lead(epoch_us(reading_ts)) OVER (PARTITION BY equipment_id ORDER BY reading_ts)
        - epoch_us(reading_ts) AS until_next
    FROM samples
)
SELECT reading_ts::DATE AS day, equipment_id, sum(length) AS covered_hours,
    sum(tph * length) AS total_tons, sum(kw * length) AS total_kwh
FROM (SELECT *, least(coalesce(until_next, 300e6), 300e6) / 3600e6 AS length FROM spaced)
GROUP BY ALL
