WITH days AS (
    SELECT reading_ts::DATE AS day, equipment_id,
        100 * count(*) FILTER (status = 1) / count(*) AS utilization_pct,
        avg(throughput_tph) FILTER (status = 1 AND isfinite(throughput_tph)) AS running_tph
    FROM telemetry
    WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL
    GROUP BY ALL
), targets AS (
    SELECT equipment_id, max(target_utilization_pct) AS target_utilization_pct
    FROM equipment_benchmarks WHERE isfinite(target_utilization_pct) GROUP BY ALL
), plates AS (
    SELECT equipment_id, max(nameplate_tph) AS nameplate_tph FROM equipment_metadata GROUP BY ALL
)
SELECT day, equipment_id, utilization_pct, target_utilization_pct,
    coalesce(utilization_pct >= target_utilization_pct, false) AS meets_target,
    running_tph, nameplate_tph,
    CASE WHEN nameplate_tph > 0 THEN 100 * running_tph / nameplate_tph END AS nameplate_load_pct
FROM days LEFT JOIN targets USING (equipment_id) LEFT JOIN plates USING (equipment_id)
