SELECT left(record_key, 10) AS day_text, count(*) AS entries FROM data_quality GROUP BY ALL
