SELECT event_id, event_ts, user_id, document_id, shared_with_user_id
FROM {{activity}}
WHERE event_type = 'document_shared' AND document_id IS NOT NULL AND event_date >= DATE '2024-04-01'
