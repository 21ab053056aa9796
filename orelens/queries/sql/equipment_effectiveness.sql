WITH nameplates AS (
    SELECT equipment_id, max(nameplate_tph) AS nameplate_tph
    FROM equipment_metadata WHERE nameplate_tph > 0 GROUP BY ALL
), days AS (
    SELECT reading_ts::DATE AS day, equipment_id, nameplate_tph,
        100 * count(*) FILTER (status = 1) / count(*) AS availability_pct,
        100 * avg(throughput_tph) FILTER (status = 1 AND throughput_tph BETWEEN 0 AND 1000)
            / nameplate_tph AS performance_pct
    FROM telemetry LEFT JOIN nameplates USING (equipment_id)
    WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL
    GROUP BY 1, 2, 3
), figures AS (
    SELECT *,
        if(availability_pct = 0, 0, availability_pct * performance_pct / 100) AS effectiveness_pct
    FROM days
)
SELECT *,
    100 - availability_pct AS availability_loss_pct,
    availability_pct - effectiveness_pct AS performance_loss_pct,
    CASE WHEN effectiveness_pct IS NOT NULL THEN row_number() OVER (
        PARTITION BY day ORDER BY round(effectiveness_pct, 6) NULLS LAST, equipment_id
    )::INT END AS loss_rank
FROM figures
