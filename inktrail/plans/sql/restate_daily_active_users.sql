SELECT
    event_ts::DATE AS event_date,
    count(DISTINCT user_id) FILTER (is_stored) AS dau_before,
    count(DISTINCT user_id) AS dau_after
FROM (
    SELECT event_ts, user_id, true AS is_stored FROM app_events
    UNION ALL
    SELECT event_ts, user_id, false
    FROM {{audit}} ANTI JOIN app_events USING (event_id)
    WHERE event_type IS NOT NULL
)
WHERE event_ts IS NOT NULL
GROUP BY ALL
HAVING dau_before <> dau_after
