-- Each acting user's bounds and number of audit rows.
SELECT user_id, min(event_ts) AS first_seen_ts, max(event_ts) AS last_seen_ts, count(*) AS n_events
FROM {{audit}}
GROUP BY ALL
HAVING user_id IS NOT NULL
