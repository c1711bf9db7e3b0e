WITH logins AS (
    SELECT user_id, event_ts, arg_max(lower(payload ->> '$.device'), event_pk) AS login_device
    FROM {{fact_payloads}}
    WHERE event_type = 'user_login' AND json_type(payload, '$.device') = 'VARCHAR'
    GROUP BY ALL
)
SELECT
    coalesce(login_device, 'unknown') AS device,
    count(*) AS session_count,
    count(DISTINCT s.user_id) AS n_users,
    avg(session_duration_seconds) AS avg_session_duration_seconds
FROM {{sessions}} AS s
ASOF LEFT JOIN logins ON s.user_id = logins.user_id AND s.session_start_ts >= logins.event_ts
GROUP BY ALL
