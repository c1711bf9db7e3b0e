-- The top-level keys of each audit payload, with the last value of a repeated key.
SELECT event_id, field.key, field.value, field.type
FROM raw_events, json_each(CASE WHEN json_valid(raw_json) THEN raw_json END) AS field
WHERE field.fullkey LIKE '$.%'
QUALIFY row_number() OVER (PARTITION BY event_id, field.key ORDER BY field.id DESC) = 1
