-- The distinct users of each active day.
SELECT event_date, count(DISTINCT user_id) AS dau FROM {{activity}} GROUP BY ALL
