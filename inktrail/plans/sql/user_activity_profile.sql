WITH favourites AS (
    SELECT user_id, document_id AS top_document_id
    FROM app_events
    WHERE document_id IS NOT NULL
    GROUP BY user_id, document_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, document_id) = 1
)
SELECT
    user_id,
    count(*) AS n_events,
    count(DISTINCT event_ts::DATE) AS active_days,
    count(DISTINCT session_id) AS n_sessions,
    count(DISTINCT document_id) AS n_documents,
    count(*) FILTER (event_type = 'user_login') AS logins,
    count(*) FILTER (event_type = 'document_edit') AS edits,
    count(*) FILTER (event_type = 'comment_added') AS comments,
    count(*) FILTER (event_type = 'document_shared') AS shares,
    top_document_id
FROM app_events
LEFT JOIN favourites USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY ALL
