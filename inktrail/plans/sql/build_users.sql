SELECT * EXCLUDE (n_events) FROM {{audit_users}}
