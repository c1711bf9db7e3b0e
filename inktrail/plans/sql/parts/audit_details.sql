-- Audit rows with the details and metadata that their payload states.
SELECT
    audit.*,
    coalesce(payload ->> '$.comment.text', payload ->> '$.comment_text') AS comment_text,
    coalesce(payload ->> '$.shared_with_user_id', payload ->> '$.sharedWithUserId') AS recipient,
    coalesce(payload ->> '$.edit.chars_delta', payload ->> '$.edit_chars_delta') AS delta_text,
    coalesce(payload ->> '$.document.title', payload ->> '$.title') AS title,
    coalesce(
        payload ->> '$.document.owner_user_id',
        payload ->> '$.owner_user_id',
        payload ->> '$.ownerUserId'
    ) AS owner_user_id
FROM {{audit}} AS audit
LEFT JOIN (
    SELECT event_id, json_group_object(key, value) AS payload FROM {{audit_fields}} GROUP BY ALL
) USING (event_id)
