WITH members AS (
    SELECT document_id, user_id, count(*) OVER (PARTITION BY document_id) AS size
    FROM app_events
    WHERE document_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY document_id, user_id
    QUALIFY size >= 3
)
SELECT
    a.document_id AS document_a,
    b.document_id AS document_b,
    count(*) AS common_users,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM members AS a
JOIN members AS b ON a.user_id = b.user_id AND a.document_id < b.document_id
GROUP BY 1, 2, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
