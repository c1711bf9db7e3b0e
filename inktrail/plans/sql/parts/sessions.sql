-- Logged sessions.
SELECT
    user_id,
    session_id,
    min(event_ts) AS session_start_ts,
    max(event_ts) AS session_end_ts,
    (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) // 1000000 AS session_duration_seconds,
    count(*) AS n_events
FROM {{activity}}
GROUP BY ALL
HAVING session_id IS NOT NULL
