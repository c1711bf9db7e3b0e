WITH days AS {{recent_days}},
used AS (FROM {{activity}} JOIN days USING (event_date)),
cells AS (
    SELECT event_date, event_type, is_spike, count(DISTINCT user_id) AS n_users
    FROM used
    GROUP BY ALL
)
SELECT
    event_date,
    event_type,
    n_users,
    (SELECT coalesce(sum(n_users), 0) FROM cells WHERE event_type = c.event_type AND NOT is_spike)
        / (SELECT count(*) FROM days WHERE NOT is_spike) AS usual_users,
    (
        SELECT document_id
        FROM used
        WHERE event_date = c.event_date AND event_type = c.event_type AND document_id IS NOT NULL
        GROUP BY document_id
        ORDER BY count(DISTINCT user_id) DESC, document_id
        LIMIT 1
    ) AS top_document_id
FROM cells AS c
WHERE is_spike
