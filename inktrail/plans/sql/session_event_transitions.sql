SELECT
    from_type,
    to_type,
    count(*) AS n_transitions,
    n_transitions / sum(n_transitions) OVER (PARTITION BY from_type) AS probability
FROM (
    SELECT event_type AS from_type, lead(event_type) OVER session AS to_type
    FROM {{activity}}
    WHERE session_id IS NOT NULL
    WINDOW session AS (PARTITION BY user_id, session_id ORDER BY event_ts, event_pk)
)
WHERE to_type IS NOT NULL
GROUP BY 1, 2
