WITH readings AS (
    SELECT * REPLACE (
        CASE WHEN NOT isnan(throughput_tph) THEN throughput_tph END AS throughput_tph,
        CASE WHEN NOT isnan(power_kw) THEN power_kw END AS power_kw,
        CASE WHEN NOT isnan(temperature_c) THEN temperature_c END AS temperature_c,
        CASE WHEN NOT isnan(pressure_kpa) THEN pressure_kpa END AS pressure_kpa
    )
    FROM telemetry
), checked AS (
    SELECT *, CASE
        WHEN reading_ts IS NULL OR equipment_id IS NULL THEN 'missing_key'
        WHEN NOT EXISTS (FROM equipment_metadata m WHERE m.equipment_id = r.equipment_id)
            THEN 'unknown_equipment'
        WHEN throughput_tph NOT BETWEEN 0 AND 1000 OR power_kw NOT BETWEEN 0 AND 5000
            OR temperature_c NOT BETWEEN -10 AND 120 OR pressure_kpa NOT BETWEEN 0 AND 500
            OR status NOT BETWEEN 0 AND 1 THEN 'out_of_range'
    END AS refusal
    FROM readings r
)
SELECT * EXCLUDE (refusal),
    coalesce(refusal, if(row_number() OVER copies = 1, 'clean', 'superseded')) AS verdict
FROM checked
WINDOW copies AS (
    PARTITION BY reading_ts, equipment_id, refusal
    ORDER BY load_ts DESC,
        throughput_tph DESC NULLS LAST, power_kw DESC NULLS LAST,
        temperature_c DESC NULLS LAST, pressure_kpa DESC NULLS LAST,
        status DESC NULLS LAST, area DESC NULLS LAST
)
