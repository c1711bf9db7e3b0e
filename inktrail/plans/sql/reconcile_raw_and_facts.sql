SELECT
    event_id,
    if(event_type IS NULL, 'untyped', 'pending') AS status,
    NULL::VARCHAR AS differing_columns
FROM raw_events ANTI JOIN app_events USING (event_id)
UNION ALL
SELECT
    event_id,
    'differs',
    concat_ws(
        ',',
        if(a.event_type IS DISTINCT FROM f.event_type, 'event_type', NULL),
        if(a.event_ts IS DISTINCT FROM f.event_ts, 'event_ts', NULL),
        if(a.user_id IS DISTINCT FROM f.user_id, 'user_id', NULL),
        if(a.document_id IS DISTINCT FROM f.document_id, 'document_id', NULL),
        if(a.session_id IS DISTINCT FROM f.session_id, 'session_id', NULL)
    ) AS differing_columns
FROM {{audit}} AS a
JOIN app_events AS f USING (event_id)
WHERE differing_columns <> ''
