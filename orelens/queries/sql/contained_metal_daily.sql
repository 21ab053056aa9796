WITH days AS (
    SELECT reading_ts::DATE AS day, equipment_id,
        sum(throughput_tph) FILTER (isfinite(throughput_tph)) * (5 / 60) AS total_tons,
        sum(power_kw) FILTER (isfinite(power_kw)) * (5 / 60) AS total_kwh
    FROM telemetry
    WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL
    GROUP BY ALL
), assays AS (
    SELECT assay_date AS day,
        avg(moisture_pct) FILTER (isfinite(moisture_pct)) AS moisture_pct,
        avg(ore_grade_pct) FILTER (isfinite(ore_grade_pct)) AS ore_grade_pct
    FROM lab_assays GROUP BY ALL
)
SELECT day, equipment_id, total_tons AS wet_tons, moisture_pct, ore_grade_pct,
    total_tons * (1 - moisture_pct) AS dry_tons,
    dry_tons * ore_grade_pct / 100 AS metal_tons
FROM days LEFT JOIN assays USING (day)
