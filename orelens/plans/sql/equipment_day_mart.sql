WITH readings AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(throughput_tph) THEN throughput_tph END AS throughput_tph,
        CASE WHEN isfinite(power_kw) THEN power_kw END AS power_kw
    ), reading_ts::DATE AS day
    FROM telemetry
    WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL
), produced AS (
    SELECT day, equipment_id, count(*) AS reading_rows,
        100 * count(*) FILTER (status = 1) / count(*) AS utilization_pct,
        sum(throughput_tph) * (5 / 60) AS total_tons, sum(power_kw) * (5 / 60) AS total_kwh
    FROM readings GROUP BY ALL
), stopped AS (
    SELECT start_ts::DATE AS day, equipment_id, count(*) AS stops,
        sum(duration_min) FILTER (isfinite(duration_min)) AS stopped_min
    FROM downtime_events WHERE start_ts IS NOT NULL AND equipment_id IS NOT NULL GROUP BY ALL
), register AS (
    SELECT equipment_id, min(area) AS area, max(nameplate_tph) AS nameplate_tph
    FROM equipment_metadata GROUP BY ALL
), grades AS (
    SELECT assay_date AS day, avg(ore_grade_pct) AS ore_grade_pct
    FROM lab_assays WHERE isfinite(ore_grade_pct) GROUP BY ALL
), prices AS (
    SELECT price_date AS day, avg(usd_per_mwh) AS usd_per_mwh
    FROM power_prices WHERE isfinite(usd_per_mwh) GROUP BY ALL
)
SELECT day, equipment_id, area, nameplate_tph, coalesce(reading_rows, 0) AS readings,
    utilization_pct, total_tons, total_kwh, coalesce(stops, 0) AS downtime_count,
    coalesce(stopped_min, 0) AS downtime_min, ore_grade_pct, usd_per_mwh
FROM (SELECT * FROM produced FULL JOIN stopped USING (day, equipment_id))
LEFT JOIN register USING (equipment_id)
LEFT JOIN grades USING (day)
LEFT JOIN prices USING (day)
