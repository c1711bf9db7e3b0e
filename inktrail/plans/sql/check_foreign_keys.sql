SELECT constraint_name, missing_key, count(*) AS n_rows
FROM (
    SELECT 'document_owner' AS constraint_name, owner_user_id AS missing_key
    FROM app_documents ANTI JOIN app_users ON user_id = owner_user_id
    UNION ALL
    SELECT 'event_user', user_id FROM app_events ANTI JOIN app_users USING (user_id)
    UNION ALL
    SELECT 'event_document', document_id FROM app_events ANTI JOIN app_documents USING (document_id)
)
WHERE missing_key IS NOT NULL
GROUP BY ALL
