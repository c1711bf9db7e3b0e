SELECT table_name, dated::DATE AS stored_date, count(*) AS n_rows
FROM (
    SELECT 'events' AS table_name, event_ts AS dated FROM {{audit}} WHERE event_type IS NOT NULL
    UNION ALL
    SELECT 'users', first_seen_ts FROM {{audit_users}}
    UNION ALL
    SELECT 'documents', created_ts FROM {{audit_documents}}
)
GROUP BY ALL
