-- Shares between two different, named people.
SELECT DISTINCT document_id, user_id AS sender, shared_with_user_id AS recipient
FROM app_events
WHERE event_type = 'document_shared' AND sender NOT IN ('', recipient) AND recipient <> ''
