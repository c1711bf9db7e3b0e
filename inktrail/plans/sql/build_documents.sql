SELECT * EXCLUDE (event_id, n_events) FROM {{audit_documents}}
