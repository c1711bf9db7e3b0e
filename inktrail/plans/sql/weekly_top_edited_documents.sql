WITH weekly AS (
    SELECT date_trunc('week', event_ts)::DATE AS week_start, document_id, count(*) AS edits
    FROM app_events
    WHERE event_type = 'document_edit' AND document_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL
)
SELECT
    w.week_start,
    (row_number() OVER (PARTITION BY w.week_start ORDER BY w.edits DESC, w.document_id))::INT
        AS edit_rank,
    w.document_id,
    title,
    w.edits AS edit_events,
    coalesce(p.edits, 0) AS previous_edit_events
FROM weekly AS w
LEFT JOIN weekly AS p ON p.document_id = w.document_id AND p.week_start = w.week_start - 7
LEFT JOIN app_documents AS d ON d.document_id = w.document_id
QUALIFY edit_rank <= 10
