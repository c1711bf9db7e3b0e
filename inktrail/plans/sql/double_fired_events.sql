SELECT
    event_id,
    first_value(event_id) OVER (twins ORDER BY event_pk) AS original_event_id,
    count(*) OVER twins AS n_copies
FROM {{activity}}
WINDOW twins AS (
    PARTITION BY
        event_type, event_ts, user_id, document_id, session_id,
        comment_text, shared_with_user_id, edit_chars_delta
)
QUALIFY event_id <> original_event_id
