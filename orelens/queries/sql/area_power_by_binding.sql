WITH areas AS (
    SELECT area, count(*) AS readings, avg(power_kw) AS avg_power_kw
    FROM telemetry
    WHERE status = 1 AND power_kw BETWEEN 500 AND 5000 AND area <> 'x'' OR ''1''=''1'
    GROUP BY area
)
SELECT unnest(['named', 'positional']) AS binding, * FROM areas
