SELECT
    event_id,
    document_id,
    event_ts,
    row_number() OVER timeline AS edit_no,
    edit_chars_delta,
    (sum(edit_chars_delta) OVER timeline)::BIGINT AS net_chars
FROM app_events
WHERE event_type = 'document_edit'
    AND COLUMNS(['document_id', 'event_ts', 'edit_chars_delta']) IS NOT NULL
WINDOW timeline AS (PARTITION BY document_id ORDER BY event_ts, event_pk)
