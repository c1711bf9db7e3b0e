SELECT document_id
FROM app_events
GROUP BY ALL
HAVING document_id IS NOT NULL
    AND bool_or(event_type = 'document_shared')
    AND NOT bool_or(event_type = 'document_edit')
ORDER BY document_id
