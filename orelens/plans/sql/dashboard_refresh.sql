WITH readings AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(throughput_tph) THEN throughput_tph END AS throughput_tph,
        CASE WHEN isfinite(power_kw) THEN power_kw END AS power_kw
    ), reading_ts::DATE AS day
    FROM telemetry
), thresholds AS (
    SELECT equipment_id,
        CASE WHEN isfinite(min_throughput_tph) THEN min_throughput_tph END AS min_throughput_tph,
        CASE WHEN isfinite(max_specific_energy_kwhpt) THEN max_specific_energy_kwhpt END
            AS max_specific_energy_kwhpt
    FROM equipment_benchmarks
), kpis AS (
    SELECT day, equipment_id,
        avg(throughput_tph) AS avg_tph,
        sum(throughput_tph) * (5 / 60) AS total_tons,
        sum(power_kw) * (5 / 60) AS total_kwh,
        100 * count(*) FILTER (status = 1) / count(*) AS utilization_pct,
        min_throughput_tph, max_specific_energy_kwhpt,
        sum(power_kw) / nullif(sum(throughput_tph), 0) AS specific_energy_kwhpt
    FROM readings LEFT JOIN thresholds USING (equipment_id)
    WHERE day IS NOT NULL AND equipment_id IN (SELECT equipment_id FROM equipment_metadata)
    GROUP BY ALL
), header AS (
    SELECT day, count(*) AS equipment_count,
        avg(utilization_pct) AS avg_utilization_pct,
        coalesce(sum(total_tons), 0) AS total_tons,
        avg(specific_energy_kwhpt) AS avg_specific_energy_kwhpt,
        min(equipment_id) AS series_equipment_id
    FROM kpis
    WHERE day = (SELECT max(day) FROM readings)
    GROUP BY day
)
SELECT *,
    (SELECT count(*) FROM readings r WHERE r.day = h.day AND equipment_id = series_equipment_id)
        AS series_rows,
    (SELECT count(*) FROM downtime_events WHERE start_ts::DATE = h.day) AS downtime_count
FROM header h
