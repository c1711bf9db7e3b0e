WITH sessions AS {{sessions}},
levels AS (
    SELECT instant, step, sum(step) OVER (ORDER BY instant, step DESC)::BIGINT AS n_open
    FROM (
        SELECT session_start_ts AS instant, 1 AS step FROM sessions
        UNION ALL
        SELECT session_end_ts, -1 FROM sessions
    )
)
SELECT
    instant::DATE AS event_date,
    count(*) AS sessions_started,
    max(n_open) AS peak_open,
    first(instant ORDER BY n_open DESC, instant) AS peak_ts
FROM levels
WHERE step = 1
GROUP BY ALL
