WITH raw AS (
    SELECT reading_ts::DATE AS day, equipment_id,
        sum(throughput_tph) FILTER (isfinite(throughput_tph)) * (5 / 60) AS total_tons,
        sum(power_kw) FILTER (isfinite(power_kw)) * (5 / 60) AS total_kwh
    FROM telemetry
    WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL
    GROUP BY ALL
), samples AS (
    SELECT equipment_id, reading_ts,
        avg(throughput_tph) FILTER (throughput_tph BETWEEN 0 AND 1000) AS tph,
        avg(power_kw) FILTER (power_kw BETWEEN 0 AND 5000) AS kw
    FROM telemetry
    WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL
    GROUP BY ALL
), clean AS (
    SELECT reading_ts::DATE AS day, equipment_id,
        sum(tph) * (5 / 60) AS clean_tons, sum(kw) * (5 / 60) AS clean_kwh
    FROM samples GROUP BY ALL
)
SELECT day, equipment_id,
    total_tons AS raw_tons, total_kwh AS raw_kwh, total_kwh / nullif(total_tons, 0) AS raw_kwhpt,
    clean_tons, clean_kwh, clean_kwh / nullif(clean_tons, 0) AS clean_kwhpt
FROM raw JOIN clean USING (day, equipment_id)
