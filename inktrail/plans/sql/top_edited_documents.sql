SELECT document_id, count(*) FILTER (event_type = 'document_edit') AS edit_events
FROM app_events
GROUP BY ALL
HAVING document_id IS NOT NULL AND edit_events > 0
ORDER BY 2 DESC, document_id
LIMIT 10
