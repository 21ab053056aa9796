SELECT equipment_id,
    if(isnan(target_utilization_pct), NULL, target_utilization_pct) AS target_utilization_pct,
    if(isnan(max_specific_energy_kwhpt), NULL, max_specific_energy_kwhpt)
        AS max_specific_energy_kwhpt,
    if(isnan(min_throughput_tph), NULL, min_throughput_tph) AS min_throughput_tph
FROM equipment_benchmarks
