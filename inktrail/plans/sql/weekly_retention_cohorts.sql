WITH members AS (
    SELECT
        user_id,
        min(week_start) AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM {{activity}}
    GROUP BY user_id
)
SELECT
    cohort_week,
    ((week_start - cohort_week) // 7)::INT AS week_offset,
    cohort_size,
    count(DISTINCT user_id) AS active_users,
    active_users / cohort_size AS retention
FROM {{activity}}
JOIN members USING (user_id)
GROUP BY 1, 2, 3
