SELECT
    d.owner_user_id,
    u.first_seen_ts AS owner_first_seen_ts,
    count(*) AS n_events,
    count(DISTINCT e.document_id) AS n_documents,
    count(DISTINCT e.user_id) AS n_collaborators
FROM app_events AS e
JOIN app_documents AS d ON d.document_id = e.document_id AND d.owner_user_id <> e.user_id
LEFT JOIN app_users AS u ON u.user_id = d.owner_user_id
WHERE e.event_ts >= TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY ALL
