SELECT
    event_type,
    key AS key_name,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type)
    END AS value_kind,
    count(*) AS n_rows,
    min(event_ts) AS first_event_ts
FROM {{audit}}
JOIN {{audit_fields}} USING (event_id)
WHERE event_type IS NOT NULL
GROUP BY ALL
