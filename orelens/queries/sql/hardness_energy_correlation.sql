WITH days AS (
    SELECT reading_ts::DATE AS day, equipment_id,
        sum(power_kw) / nullif(sum(throughput_tph), 0) AS energy
    FROM telemetry
    WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL AND status = 1
        AND throughput_tph BETWEEN 0 AND 1000 AND power_kw BETWEEN 0 AND 5000
    GROUP BY ALL
), ore AS (
    SELECT assay_date AS day, avg(bond_work_index_kwhpt) AS hardness
    FROM lab_assays WHERE isfinite(bond_work_index_kwhpt) GROUP BY ALL
), fits AS (
    SELECT equipment_id, count(*) AS paired_days,
        least(max(energy) - min(energy), max(hardness) - min(hardness)) >= 0.000001 AS both_vary,
        corr(energy, hardness) AS pearson, regr_slope(energy, hardness) AS gradient
    FROM days JOIN ore USING (day)
    WHERE energy IS NOT NULL
    GROUP BY ALL
)
SELECT equipment_id, paired_days,
    CASE WHEN both_vary THEN pearson END AS correlation,
    CASE WHEN both_vary THEN gradient END AS slope
FROM fits
WHERE paired_days >= 3
