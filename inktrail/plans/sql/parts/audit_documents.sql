-- Each document's earliest audit row, with its latest instant and its number of rows.
SELECT
    document_id,
    title,
    owner_user_id,
    event_ts AS created_ts,
    max(event_ts) OVER document AS last_seen_ts,
    event_id,
    count(*) OVER document AS n_events
FROM {{audit_details}}
WHERE document_id IS NOT NULL
WINDOW document AS (PARTITION BY document_id)
QUALIFY row_number() OVER (document ORDER BY event_ts NULLS LAST, event_id) = 1
