SELECT * REPLACE (if(isnan(duration_min), NULL, duration_min) AS duration_min) FROM downtime_events
