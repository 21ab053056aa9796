WITH points AS (
    SELECT * FROM telemetry
    WHERE equipment_id IS NOT NULL AND status = 1
        AND throughput_tph BETWEEN 0 AND 1000 AND power_kw BETWEEN 0 AND 5000
), lines AS (
    SELECT equipment_id, count(*) AS samples, avg(power_kw) AS mean_kw,
        regr_intercept(power_kw, throughput_tph) AS idle_kw,
        regr_slope(power_kw, throughput_tph) AS kw_per_tph
    FROM points
    GROUP BY ALL
    HAVING count(*) >= 30 AND count(DISTINCT throughput_tph) > 1
), residuals AS (
    SELECT *, power_kw - idle_kw - kw_per_tph * throughput_tph AS residual
    FROM points JOIN lines USING (equipment_id)
)
SELECT equipment_id, samples, idle_kw, kw_per_tph, sqrt(avg(residual ** 2)) AS rmse_kw,
    CASE WHEN min(power_kw) < max(power_kw)
        THEN 1 - sum(residual ** 2) / sum((power_kw - mean_kw) ** 2) END AS r_squared
FROM residuals
GROUP BY ALL
