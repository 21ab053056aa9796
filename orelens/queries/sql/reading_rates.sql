SELECT reading_ts, equipment_id,
    CASE WHEN isfinite(throughput_tph) THEN throughput_tph END AS tph,
    CASE WHEN isfinite(power_kw) THEN power_kw END AS kw
FROM telemetry
