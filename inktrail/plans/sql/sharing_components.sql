WITH RECURSIVE links AS (
    SELECT sender AS one, recipient AS other FROM {{share_steps}}
    UNION
    SELECT recipient, sender FROM {{share_steps}}
),
labels (user_id, component_id) USING KEY (user_id) AS (
    SELECT DISTINCT one, one FROM links
    UNION ALL
    SELECT other, min(changed.component_id)
    FROM labels AS changed
    JOIN links ON one = changed.user_id
    JOIN recurring.labels AS known ON known.user_id = other
    WHERE changed.component_id < known.component_id
    GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
