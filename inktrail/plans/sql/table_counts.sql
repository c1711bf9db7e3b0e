SELECT 'raw_events' AS table_name, count(*) AS n_rows FROM raw_events
UNION ALL SELECT 'users', count(*) FROM app_users
UNION ALL SELECT 'documents', count(*) FROM app_documents
UNION ALL SELECT 'events', count(*) FROM app_events
