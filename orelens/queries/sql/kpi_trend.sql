WITH days AS (
    SELECT reading_ts::DATE AS day, equipment_id,
        sum(throughput_tph) FILTER (isfinite(throughput_tph)) * (5 / 60) AS total_tons,
        sum(power_kw) FILTER (isfinite(power_kw)) * (5 / 60) AS total_kwh
    FROM telemetry
    WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL
    GROUP BY ALL
)
SELECT d.day, d.equipment_id, d.total_tons, d.total_kwh,
    d.total_kwh / nullif(d.total_tons, 0) AS day_kwhpt,
    max(w.total_tons) FILTER (w.day = d.day - 1) AS previous_day_tons,
    count(*) AS week_days,
    sum(w.total_tons) AS week_tons,
    sum(w.total_kwh) / nullif(sum(w.total_tons), 0) AS week_kwhpt
FROM days d JOIN days w ON w.equipment_id = d.equipment_id AND w.day BETWEEN d.day - 6 AND d.day
GROUP BY ALL
