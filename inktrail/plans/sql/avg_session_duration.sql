SELECT
    user_id,
    sum(session_duration_seconds) / count(*) AS avg_session_duration_seconds,
    count(*) AS session_count
FROM {{sessions}}
GROUP BY ALL
ORDER BY 2 DESC, user_id
