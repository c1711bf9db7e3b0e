-- Facts with their payload as a JSON object that holds the last value of each key.
SELECT app_events.*, payload
FROM app_events
LEFT JOIN (
    SELECT event_id, json_group_object(key, value) AS payload
    FROM (
        SELECT event_id, field.key, arg_max(field.value, field.id) AS value
        FROM app_events, json_each(CASE WHEN json_valid(raw_json) THEN raw_json END) AS field
        WHERE field.fullkey LIKE '$.%'
        GROUP BY ALL
    )
    GROUP BY ALL
) USING (event_id)
