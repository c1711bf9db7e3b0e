-- The stored documents after a merge of the audit table.
WITH seen AS {{audit_documents}}
SELECT
    stored.* REPLACE (greatest(stored.last_seen_ts, seen.last_seen_ts) AS last_seen_ts),
    false AS is_new,
    coalesce(seen.n_events, 0) AS n_events
FROM app_documents AS stored
LEFT JOIN seen ON seen.document_id = stored.document_id
UNION ALL
SELECT document_id, title, owner_user_id, created_ts, last_seen_ts, true, n_events
FROM seen ANTI JOIN app_documents USING (document_id)
