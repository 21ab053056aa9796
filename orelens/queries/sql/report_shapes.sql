WITH probes AS (
    SELECT unnest(['latest_day', 'next_day', 'invalid_day']) AS probe,
        unnest([latest, latest + 1, NULL]) AS day
    FROM (SELECT max(reading_ts)::DATE AS latest FROM telemetry)
), kpi_rows AS (
    SELECT DISTINCT reading_ts::DATE AS day, equipment_id,
        min_throughput_tph, max_specific_energy_kwhpt
    FROM telemetry JOIN equipment_benchmarks USING (equipment_id)
    WHERE isfinite(min_throughput_tph) AND isfinite(max_specific_energy_kwhpt)
), stop_rows AS (
    SELECT DISTINCT start_ts::DATE AS day, equipment_id FROM downtime_events
)
SELECT 'daily_kpis' AS report, probe, count(equipment_id) AS row_count,
    'equipment_id,utilization_pct,total_tonnage_t,total_energy_kwh,specific_energy_kwhpt,'
        || 'avg_throughput_tph,meets_min_throughput,meets_max_specific_energy' AS column_names
FROM probes LEFT JOIN kpi_rows USING (day) GROUP BY probe
UNION ALL
SELECT 'downtime_summary', probe, count(equipment_id), 'equipment_id,events,total_downtime_min'
FROM probes LEFT JOIN stop_rows USING (day) GROUP BY probe
UNION ALL
SELECT 'dashboard_downtime', probe, count(stop_rows.day), 'equipment_id,events,total_downtime_min'
FROM probes LEFT JOIN stop_rows USING (day) GROUP BY probe
