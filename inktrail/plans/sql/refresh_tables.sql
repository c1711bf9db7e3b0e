WITH users AS {{merged_users}},
documents AS {{merged_documents}},
pending AS (FROM raw_events ANTI JOIN app_events USING (event_id) WHERE event_type IS NOT NULL)
SELECT
    'users' AS table_name,
    count(*) FILTER (is_new) AS rows_inserted,
    (
        SELECT count(*) FROM (FROM app_users EXCEPT SELECT * EXCLUDE (is_new, n_events) FROM users)
    ) AS rows_updated,
    count(*) AS rows_after
FROM users
UNION ALL
SELECT
    'documents',
    count(*) FILTER (is_new),
    (
        SELECT count(*)
        FROM (FROM app_documents EXCEPT SELECT * EXCLUDE (is_new, n_events) FROM documents)
    ),
    count(*)
FROM documents
UNION ALL
SELECT 'events', count(*), 0, count(*) + (SELECT count(*) FROM app_events) FROM pending
