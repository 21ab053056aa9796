WITH offered AS (
    SELECT *, false AS resent FROM telemetry UNION ALL SELECT *, true FROM telemetry_resends
), readings AS (
    SELECT * REPLACE (
        CASE WHEN NOT isnan(throughput_tph) THEN throughput_tph END AS throughput_tph,
        CASE WHEN NOT isnan(power_kw) THEN power_kw END AS power_kw,
        CASE WHEN NOT isnan(temperature_c) THEN temperature_c END AS temperature_c,
        CASE WHEN NOT isnan(pressure_kpa) THEN pressure_kpa END AS pressure_kpa
    )
    FROM offered
    WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL
)
SELECT * EXCLUDE (resent), CASE
    WHEN NOT resent THEN 'kept'
    WHEN bool_and(resent) OVER (PARTITION BY reading_ts, equipment_id) THEN 'inserted'
    ELSE 'updated'
END AS outcome
FROM readings
QUALIFY 1 = row_number() OVER (
    PARTITION BY reading_ts, equipment_id
    ORDER BY load_ts DESC, resent,
        throughput_tph DESC NULLS LAST, power_kw DESC NULLS LAST,
        temperature_c DESC NULLS LAST, pressure_kpa DESC NULLS LAST,
        status DESC NULLS LAST, area DESC NULLS LAST
)
