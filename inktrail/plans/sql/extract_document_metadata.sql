SELECT event_id, document_id, title, owner_user_id
FROM {{audit_details}}
WHERE document_id IS NOT NULL AND coalesce(title, owner_user_id) IS NOT NULL
