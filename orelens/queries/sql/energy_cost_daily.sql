WITH days AS (
    SELECT reading_ts::DATE AS day, equipment_id,
        sum(throughput_tph) FILTER (isfinite(throughput_tph)) * (5 / 60) AS total_tons,
        sum(power_kw) FILTER (isfinite(power_kw)) * (5 / 60) AS total_kwh
    FROM telemetry
    WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL
    GROUP BY ALL
), prices AS (
    SELECT price_date, avg(usd_per_mwh) AS usd_per_mwh
    FROM power_prices WHERE price_date IS NOT NULL AND isfinite(usd_per_mwh) GROUP BY ALL
)
SELECT days.*, price_date, usd_per_mwh,
    total_kwh / 1000 * usd_per_mwh AS cost_usd,
    cost_usd / nullif(total_tons, 0) AS usd_per_ton
FROM days ASOF LEFT JOIN prices ON day >= price_date
