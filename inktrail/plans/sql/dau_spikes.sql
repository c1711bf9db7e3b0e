SELECT * EXCLUDE (is_spike) FROM {{recent_days}} WHERE is_spike ORDER BY event_date
