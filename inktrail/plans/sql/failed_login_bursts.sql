WITH failures AS (
    SELECT
        user_id,
        event_ts,
        CASE WHEN json_type(payload, '$.ip') = 'VARCHAR' THEN payload ->> '$.ip' END AS ip,
        epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER timeline AS pause
    FROM {{fact_payloads}}
    WHERE event_type = 'user_login'
        AND user_id IS NOT NULL
        AND event_ts IS NOT NULL
        AND (payload -> '$.success')::VARCHAR = 'false'
    WINDOW timeline AS (PARTITION BY user_id ORDER BY event_ts)
)
SELECT
    user_id,
    min(event_ts) AS first_ts,
    max(event_ts) AS last_ts,
    count(*) AS failures,
    count(DISTINCT ip) AS n_addresses
FROM (
    SELECT *, count(*) FILTER (pause > 300e6) OVER (PARTITION BY user_id ORDER BY event_ts) AS run
    FROM failures
)
GROUP BY user_id, run
HAVING count(*) >= 5
