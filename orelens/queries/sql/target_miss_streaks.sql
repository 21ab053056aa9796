WITH minimums AS (
    SELECT equipment_id, max(min_throughput_tph) AS min_throughput_tph
    FROM equipment_benchmarks WHERE isfinite(min_throughput_tph) GROUP BY ALL
), misses AS (
    SELECT reading_ts::DATE AS day, equipment_id, min_throughput_tph, avg(throughput_tph) AS avg_tph
    FROM telemetry JOIN minimums USING (equipment_id)
    WHERE reading_ts IS NOT NULL AND isfinite(throughput_tph)
    GROUP BY ALL
    HAVING round(avg_tph, 6) < min_throughput_tph
), numbered AS (
    SELECT *, day - (row_number() OVER (PARTITION BY equipment_id ORDER BY day))::INT AS streak
    FROM misses
)
SELECT equipment_id, min(day) AS first_day, max(day) AS last_day, count(*) AS streak_days,
    min_throughput_tph, min(avg_tph) AS worst_avg_tph
FROM numbered
GROUP BY equipment_id, min_throughput_tph, streak
HAVING count(*) >= 2
