SELECT dq_id,
    try_cast(regexp_extract(record_key, '^\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d(\.\d+)?)?') AS TIMESTAMP)
        AS reading_ts
FROM data_quality
