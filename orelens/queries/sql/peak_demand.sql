WITH machines AS (
    SELECT area, time_bucket(INTERVAL 15 MINUTE, reading_ts) AS period, equipment_id,
        avg(power_kw) AS kw
    FROM telemetry
    WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL
        AND area IS NOT NULL AND power_kw BETWEEN 0 AND 5000
    GROUP BY ALL
), demands AS (
    SELECT period::DATE AS day, area, period, sum(kw) AS demand FROM machines GROUP BY ALL
)
SELECT day, area, count(*) AS quarters, avg(demand) AS avg_kw, max(demand) AS peak_kw,
    min(period) FILTER (peak - demand <= 0.000001) AS peak_ts,
    avg(demand) / nullif(max(demand), 0) AS load_factor
FROM (SELECT *, max(demand) OVER (PARTITION BY day, area) AS peak FROM demands)
GROUP BY ALL
