WITH tidied AS (
    SELECT lower(trim(regexp_replace(reason, '[ \t\r\n]+', ' ', 'g'), ' ')) AS tidy, duration_min
    FROM downtime_events
), totals AS (
    SELECT coalesce(nullif(tidy, ''), 'unknown') AS reason, count(*) AS events,
        coalesce(sum(duration_min) FILTER (isfinite(duration_min)), 0) AS total_min
    FROM tidied
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS position,
    100 * total_min / nullif(sum(total_min) OVER (), 0) AS share_pct,
    100 * sum(total_min) OVER ranking / nullif(sum(total_min) OVER (), 0) AS cumulative_pct
FROM totals
WINDOW ranking AS (ORDER BY round(total_min, 6) DESC, reason)
