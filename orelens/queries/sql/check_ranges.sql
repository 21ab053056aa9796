WITH readings AS (
    SELECT * REPLACE (
        CASE WHEN NOT isnan(throughput_tph) THEN throughput_tph END AS throughput_tph,
        CASE WHEN NOT isnan(power_kw) THEN power_kw END AS power_kw,
        CASE WHEN NOT isnan(temperature_c) THEN temperature_c END AS temperature_c,
        CASE WHEN NOT isnan(pressure_kpa) THEN pressure_kpa END AS pressure_kpa
    )
    FROM telemetry
)
SELECT *, 'throughput_tph' AS _col, 0::DOUBLE AS _lo, 1000::DOUBLE AS _hi
FROM readings WHERE throughput_tph NOT BETWEEN 0 AND 1000
UNION ALL
SELECT *, 'power_kw', 0, 5000 FROM readings WHERE power_kw NOT BETWEEN 0 AND 5000
UNION ALL
SELECT *, 'temperature_c', -10, 120 FROM readings WHERE temperature_c NOT BETWEEN -10 AND 120
UNION ALL
SELECT *, 'pressure_kpa', 0, 500 FROM readings WHERE pressure_kpa NOT BETWEEN 0 AND 500
UNION ALL
SELECT *, 'status', 0, 1 FROM readings WHERE status NOT BETWEEN 0 AND 1
