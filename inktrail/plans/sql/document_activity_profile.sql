SELECT
    document_id,
    title,
    owner_user_id,
    count(*) FILTER (event_type = 'document_edit') AS edits,
    count(*) FILTER (event_type = 'comment_added') AS comments,
    count(*) FILTER (event_type = 'document_shared') AS shares,
    count(DISTINCT user_id) FILTER (event_type = 'document_edit') AS n_editors,
    count(DISTINCT shared_with_user_id)
        FILTER (event_type = 'document_shared' AND shared_with_user_id <> '') AS n_recipients,
    (sum(edit_chars_delta) FILTER (event_type = 'document_edit'))::BIGINT AS net_chars,
    max(event_ts) FILTER (event_type = 'document_edit') AS last_edit_ts
FROM app_documents
LEFT JOIN app_events USING (document_id)
GROUP BY ALL
