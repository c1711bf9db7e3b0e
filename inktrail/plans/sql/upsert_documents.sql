SELECT * EXCLUDE (n_events) FROM {{merged_documents}}
