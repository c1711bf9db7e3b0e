SELECT
    day_of_week,
    hour(event_ts)::INT AS hour_of_day,
    event_type,
    count(*) AS n_events,
    count(DISTINCT user_id) AS n_users,
    n_events / sum(n_events) OVER (PARTITION BY event_type) AS type_share
FROM app_events
WHERE day_of_week IS NOT NULL AND event_ts IS NOT NULL
GROUP BY 1, 2, 3
