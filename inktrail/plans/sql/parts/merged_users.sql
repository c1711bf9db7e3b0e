-- The stored users after a merge of the audit table.
SELECT
    user_id,
    least(stored.first_seen_ts, seen.first_seen_ts) AS first_seen_ts,
    greatest(stored.last_seen_ts, seen.last_seen_ts) AS last_seen_ts,
    stored.user_id IS NULL AS is_new,
    coalesce(seen.n_events, 0) AS n_events
FROM app_users AS stored
FULL JOIN {{audit_users}} AS seen USING (user_id)
