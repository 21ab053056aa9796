WITH logged AS (
    SELECT created_ts::DATE AS log_day, table_name, check_name, severity,
        regexp_replace(record_key, '\|fact_telemetry$', '') AS finding
    FROM data_quality
), described AS (
    SELECT *, min(log_day) OVER (PARTITION BY table_name, check_name, finding) AS first_day,
        nullif(substr(finding, nullif(strpos(finding, '|'), 0) + 1), 'null') AS machine
    FROM logged
)
SELECT log_day, table_name, check_name, severity, count(*) AS entries,
    count(DISTINCT finding) AS findings,
    count(DISTINCT finding) FILTER (log_day = first_day) AS new_findings,
    count(DISTINCT machine) AS machines
FROM described
GROUP BY ALL
