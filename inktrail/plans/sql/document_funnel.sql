WITH stages AS (
    SELECT
        list({'type': event_type, 'ts': event_ts}) AS story,
        list_min([e.ts FOR e IN story IF e.type = 'document_created']) AS created
    FROM app_events
    WHERE document_id IS NOT NULL
    GROUP BY document_id
),
reached AS (
    SELECT
        created,
        list_min([e.ts FOR e IN story IF e.type = 'document_edit' AND e.ts >= created]) AS edited,
        list_min([e.ts FOR e IN story IF e.type = 'document_shared' AND e.ts >= edited]) AS shared,
        list_min([e.ts FOR e IN story IF e.type = 'comment_added' AND e.ts >= shared]) AS commented
    FROM stages
    WHERE created IS NOT NULL
)
SELECT
    date_trunc('week', created)::DATE AS week_start,
    count(created) AS n_created,
    count(edited) AS n_edited,
    count(shared) AS n_shared,
    count(commented) AS n_commented
FROM reached
GROUP BY ALL
