WITH instants AS (
    SELECT
        user_id,
        event_ts,
        epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER timeline AS pause
    FROM (SELECT DISTINCT user_id, event_ts FROM {{activity}})
    WINDOW timeline AS (PARTITION BY user_id ORDER BY event_ts)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY user_id ORDER BY event_ts) AS run
    FROM instants
)
SELECT
    user_id,
    min(event_ts) AS session_start_ts,
    max(event_ts) AS session_end_ts,
    count(*) AS n_events,
    count(DISTINCT session_id) AS logged_sessions
FROM app_events
JOIN numbered USING (user_id, event_ts)
GROUP BY user_id, run
