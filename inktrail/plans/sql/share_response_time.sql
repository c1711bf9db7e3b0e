SELECT
    s.event_id,
    s.document_id,
    s.shared_with_user_id,
    r.event_type AS response_type,
    (epoch_us(r.event_ts) - epoch_us(s.event_ts)) // 1000000 AS wait_seconds
FROM app_events AS s
LEFT JOIN app_events AS r
    ON r.document_id = s.document_id
    AND r.user_id = s.shared_with_user_id
    AND r.event_ts > s.event_ts
WHERE s.event_type = 'document_shared'
    AND s.document_id IS NOT NULL
    AND s.event_ts IS NOT NULL
    AND s.shared_with_user_id <> ''
QUALIFY row_number() OVER (PARTITION BY s.event_id ORDER BY r.event_ts, r.event_pk) = 1
