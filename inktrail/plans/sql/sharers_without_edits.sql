SELECT
    user_id,
    count(*) FILTER (event_type = 'document_shared') AS share_events,
    count(*) FILTER (event_type = 'document_edit') AS edit_events
FROM app_events
GROUP BY ALL
HAVING user_id IS NOT NULL AND share_events >= 5 AND edit_events = 0
ORDER BY 2 DESC, user_id
