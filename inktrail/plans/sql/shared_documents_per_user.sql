SELECT
    user_id,
    count(DISTINCT document_id) AS distinct_documents_shared,
    count(document_id) AS total_share_events
FROM app_events
WHERE event_type = 'document_shared'
GROUP BY ALL
HAVING user_id IS NOT NULL AND total_share_events > 0
ORDER BY 2 DESC, user_id
