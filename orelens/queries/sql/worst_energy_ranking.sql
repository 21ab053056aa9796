WITH days AS (
    SELECT reading_ts::DATE AS day, equipment_id,
        sum(throughput_tph) * (5 / 60) AS total_tons, sum(power_kw) * (5 / 60) AS total_kwh
    FROM telemetry
    WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL
        AND throughput_tph BETWEEN 0 AND 1000 AND power_kw BETWEEN 0 AND 5000
    GROUP BY ALL
), limits AS (
    SELECT equipment_id, min(max_specific_energy_kwhpt) AS max_specific_energy_kwhpt
    FROM equipment_benchmarks WHERE isfinite(max_specific_energy_kwhpt) GROUP BY ALL
), excesses AS (
    SELECT *, total_kwh - max_specific_energy_kwhpt * total_tons AS excess_kwh
    FROM days JOIN limits USING (equipment_id)
)
SELECT day,
    (row_number() OVER (PARTITION BY day ORDER BY round(excess_kwh, 6) DESC, equipment_id))::INT
        AS position,
    equipment_id, total_tons, total_kwh, max_specific_energy_kwhpt, excess_kwh
FROM excesses
WHERE excess_kwh > 0.000001
QUALIFY position <= 10
