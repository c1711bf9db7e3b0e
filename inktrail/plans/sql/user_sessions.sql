SELECT * EXCLUDE (n_events) FROM {{sessions}}
