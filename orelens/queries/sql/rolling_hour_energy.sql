SELECT equipment_id, reading_ts, count(*) OVER past_hour AS samples,
    avg(throughput_tph) OVER past_hour AS avg_tph,
    avg(power_kw) OVER past_hour AS avg_kw,
    avg_kw / nullif(avg_tph, 0) AS roll_kwhpt
FROM telemetry
WHERE reading_ts IS NOT NULL AND equipment_id IS NOT NULL
    AND throughput_tph BETWEEN 0 AND 1000 AND power_kw BETWEEN 0 AND 5000
WINDOW past_hour AS (
    PARTITION BY equipment_id ORDER BY epoch_us(reading_ts) RANGE 3599999999 PRECEDING
)
QUALIFY row_number() OVER (PARTITION BY equipment_id, reading_ts) = 1
