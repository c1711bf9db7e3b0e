WITH weeks AS (SELECT DISTINCT user_id, week_start FROM {{activity}}),
states AS (
    SELECT
        week_start,
        NOT EXISTS (FROM weeks WHERE user_id = w.user_id AND week_start < w.week_start) AS is_new,
        EXISTS (FROM weeks WHERE user_id = w.user_id AND week_start = w.week_start - 7) AS is_kept
    FROM weeks AS w
)
SELECT
    week_start,
    count(*) AS active_users,
    count(*) FILTER (is_new) AS new_users,
    count(*) FILTER (is_kept) AS retained_users,
    active_users - new_users - retained_users AS returned_users,
    (SELECT count(*) FROM weeks WHERE week_start = s.week_start - 7) - retained_users AS lost_users
FROM states AS s
GROUP BY week_start
