WITH visits AS (SELECT DISTINCT user_id, event_date AS visit_date FROM {{activity}})
SELECT
    event_date,
    dau,
    count(DISTINCT user_id) FILTER (visit_date > event_date - 7) AS wau,
    count(DISTINCT user_id) AS mau,
    dau / mau AS stickiness
FROM {{daily}}
JOIN visits ON visit_date BETWEEN event_date - 29 AND event_date
GROUP BY event_date, dau
