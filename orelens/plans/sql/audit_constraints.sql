WITH counts (table_name, check_name, column_names, checked_rows, passed_rows) AS (
    SELECT 'telemetry', 'not_null', 'reading_ts', count(*), count(reading_ts)
    FROM telemetry
    UNION ALL
    SELECT 'telemetry', 'not_null', 'equipment_id', count(*), count(equipment_id)
    FROM telemetry
    UNION ALL
    SELECT 'telemetry', 'not_null', 'area', count(*), count(area)
    FROM telemetry
    UNION ALL
    SELECT 'downtime_events', 'not_null', 'equipment_id', count(*), count(equipment_id)
    FROM downtime_events
    UNION ALL
    SELECT 'downtime_events', 'not_null', 'start_ts', count(*), count(start_ts)
    FROM downtime_events
    UNION ALL
    SELECT 'downtime_events', 'not_null', 'end_ts', count(*), count(end_ts)
    FROM downtime_events
    UNION ALL
    SELECT 'equipment_metadata', 'not_null', 'area', count(*), count(area)
    FROM equipment_metadata
    UNION ALL
    SELECT 'telemetry', 'primary_key', 'reading_ts,equipment_id', count(*),
        count(*) FILTER (copies = 1 AND reading_ts IS NOT NULL AND equipment_id IS NOT NULL)
    FROM (SELECT *, count(*) OVER (PARTITION BY reading_ts, equipment_id) AS copies FROM telemetry)
    UNION ALL
    SELECT 'equipment_metadata', 'primary_key', 'equipment_id', count(*),
        count(*) FILTER (copies = 1 AND equipment_id IS NOT NULL)
    FROM (SELECT *, count(*) OVER (PARTITION BY equipment_id) AS copies FROM equipment_metadata)
    UNION ALL
    SELECT 'equipment_benchmarks', 'primary_key', 'equipment_id', count(*),
        count(*) FILTER (copies = 1 AND equipment_id IS NOT NULL)
    FROM (SELECT *, count(*) OVER (PARTITION BY equipment_id) AS copies FROM equipment_benchmarks)
    UNION ALL
    SELECT 'lab_assays', 'primary_key', 'assay_date', count(*),
        count(*) FILTER (copies = 1 AND assay_date IS NOT NULL)
    FROM (SELECT *, count(*) OVER (PARTITION BY assay_date) AS copies FROM lab_assays)
    UNION ALL
    SELECT 'power_prices', 'primary_key', 'price_date', count(*),
        count(*) FILTER (copies = 1 AND price_date IS NOT NULL)
    FROM (SELECT *, count(*) OVER (PARTITION BY price_date) AS copies FROM power_prices)
)
SELECT * EXCLUDE (passed_rows), checked_rows - passed_rows AS failed_rows,
    if(checked_rows = passed_rows, 'PASS', 'FAIL') AS check_result
FROM counts
