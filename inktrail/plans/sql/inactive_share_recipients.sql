SELECT
    shared_with_user_id,
    count(*) AS share_events,
    count(DISTINCT user_id) AS n_senders,
    count(DISTINCT document_id) AS n_documents,
    min(event_ts) AS first_shared_ts
FROM app_events AS s
WHERE event_type = 'document_shared'
    AND shared_with_user_id <> ''
    AND NOT EXISTS (FROM app_users WHERE user_id = s.shared_with_user_id)
    AND NOT EXISTS (FROM app_events WHERE user_id = s.shared_with_user_id)
GROUP BY ALL
