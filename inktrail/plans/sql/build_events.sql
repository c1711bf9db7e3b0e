SELECT
    event_id,
    event_type,
    event_ts,
    user_id,
    document_id,
    session_id,
    dayname(event_ts) AS day_of_week,
    comment_text,
    recipient AS shared_with_user_id,
    TRY_CAST(regexp_extract(delta_text, '^[+-]?\d+$') AS BIGINT) AS edit_chars_delta
FROM {{audit_details}}
WHERE event_type IS NOT NULL
