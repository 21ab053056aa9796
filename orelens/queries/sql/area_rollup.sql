WITH readings AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(throughput_tph) THEN throughput_tph END AS throughput_tph,
        CASE WHEN isfinite(power_kw) THEN power_kw END AS power_kw
    ), reading_ts::DATE AS day
    FROM telemetry
    WHERE reading_ts IS NOT NULL
)
SELECT
    CASE grouping(week_start, area, equipment_id)
        WHEN 0 THEN 'machine' WHEN 1 THEN 'area' WHEN 3 THEN 'week' ELSE 'total'
    END AS level,
    week_start, area, equipment_id,
    count(*) AS readings,
    count(DISTINCT machine) AS machines,
    100 * count(*) FILTER (status = 1) / count(*) AS utilization_pct,
    sum(throughput_tph) * (5 / 60) AS total_tons,
    sum(power_kw) * (5 / 60) AS total_kwh,
    sum(power_kw) / nullif(sum(throughput_tph), 0) AS specific_energy_kwhpt
FROM (SELECT *, date_trunc('week', day)::DATE AS week_start, equipment_id AS machine FROM readings)
GROUP BY ROLLUP (week_start, area, equipment_id)
HAVING count(*) > 0
