SELECT document_id, owner_user_id, event_id
FROM {{audit_documents}} AS seen
ANTI JOIN app_documents USING (document_id)
ANTI JOIN app_users ON app_users.user_id = seen.owner_user_id
ANTI JOIN raw_events ON raw_events.user_id = seen.owner_user_id
WHERE owner_user_id IS NOT NULL
