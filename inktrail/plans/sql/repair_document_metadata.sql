WITH evidence AS (
    SELECT
        event_id,
        document_id,
        event_ts,
        coalesce(payload ->> '$.document.title', payload ->> '$.title') AS title,
        coalesce(
            payload ->> '$.document.owner_user_id',
            payload ->> '$.owner_user_id',
            payload ->> '$.ownerUserId'
        ) AS owner_user_id
    FROM {{fact_payloads}}
    UNION ALL
    SELECT event_id, document_id, event_ts, title, owner_user_id
    FROM {{audit_details}} ANTI JOIN app_events USING (event_id)
),
found AS (
    SELECT
        document_id,
        any_value(title ORDER BY event_ts NULLS LAST, event_id) AS found_title,
        any_value(owner_user_id ORDER BY event_ts NULLS LAST, event_id) AS found_owner
    FROM evidence
    GROUP BY ALL
)
SELECT
    document_id,
    coalesce(d.title, found_title) AS title,
    coalesce(d.owner_user_id, found_owner) AS owner_user_id,
    d.title IS NULL AND found_title IS NOT NULL AS title_filled,
    d.owner_user_id IS NULL AND found_owner IS NOT NULL AS owner_filled
FROM app_documents AS d
JOIN found USING (document_id)
WHERE title_filled OR owner_filled
