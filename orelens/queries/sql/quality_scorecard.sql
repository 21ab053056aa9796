WITH keyed AS (
    SELECT * REPLACE (
        CASE WHEN NOT isnan(throughput_tph) THEN throughput_tph END AS throughput_tph,
        CASE WHEN NOT isnan(power_kw) THEN power_kw END AS power_kw,
        CASE WHEN NOT isnan(temperature_c) THEN temperature_c END AS temperature_c,
        CASE WHEN NOT isnan(pressure_kpa) THEN pressure_kpa END AS pressure_kpa
    )
    FROM telemetry
    WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL
)
SELECT reading_ts::DATE AS day, equipment_id, count(*) AS readings,
    count(DISTINCT time_bucket(INTERVAL 5 MINUTE, reading_ts)) AS slots_filled,
    100 * slots_filled / 288 AS completeness_pct,
    count(*) - count(DISTINCT reading_ts) AS surplus_rows,
    count(*) FILTER (
        throughput_tph IS NULL OR power_kw IS NULL OR temperature_c IS NULL OR pressure_kpa IS NULL
    ) AS missing_rows,
    count(*) FILTER (
        throughput_tph NOT BETWEEN 0 AND 1000 OR power_kw NOT BETWEEN 0 AND 5000
            OR temperature_c NOT BETWEEN -10 AND 120 OR pressure_kpa NOT BETWEEN 0 AND 500
            OR status NOT BETWEEN 0 AND 1
    ) AS out_of_range_rows,
    count(*) FILTER (load_ts > reading_ts + INTERVAL 2 HOUR) AS late_rows
FROM keyed
GROUP BY 1, 2
