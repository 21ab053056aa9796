SELECT 'dim_equipment' AS table_name, count(*) AS row_count FROM equipment_metadata
UNION ALL SELECT 'fact_telemetry', count(*) FROM telemetry
UNION ALL SELECT 'fact_downtime', count(*) FROM downtime_events
UNION ALL SELECT 'fact_lab_assays', count(*) FROM lab_assays
UNION ALL SELECT 'fact_power_price', count(*) FROM power_prices
UNION ALL SELECT 'benchmarks', count(*) FROM equipment_benchmarks
UNION ALL SELECT 'data_quality', count(*) FROM data_quality
