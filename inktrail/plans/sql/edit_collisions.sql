WITH edits AS (
    SELECT
        document_id,
        user_id,
        min(user_id) OVER last_minute <> max(user_id) OVER last_minute AS collides
    FROM {{activity}}
    WHERE event_type = 'document_edit' AND document_id IS NOT NULL
    WINDOW last_minute AS (
        PARTITION BY document_id ORDER BY epoch_us(event_ts) RANGE 60000000 PRECEDING
    )
)
SELECT
    document_id,
    count(*) AS edit_events,
    count(*) FILTER (collides) AS colliding_edits,
    count(DISTINCT user_id) FILTER (collides) AS colliding_users
FROM edits
GROUP BY ALL
HAVING colliding_edits > 0
