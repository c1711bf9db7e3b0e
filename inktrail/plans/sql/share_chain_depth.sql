WITH RECURSIVE reached (document_id, user_id, hops, via_user_id)
USING KEY (document_id, user_id) AS (
    SELECT document_id, owner_user_id, 0, NULL::VARCHAR FROM app_documents
    UNION ALL
    SELECT step.document_id, recipient, hops + 1, min(sender)
    FROM reached
    JOIN {{share_steps}} AS step ON step.document_id = reached.document_id AND sender = user_id
    WHERE NOT EXISTS (
        FROM recurring.reached WHERE document_id = step.document_id AND user_id = recipient
    )
    GROUP BY ALL
)
FROM reached WHERE hops > 0
