SELECT
    event_type,
    count(*) AS n_rows,
    count(*) - count(time_text) AS missing_time,
    count(time_text) - count(event_ts) AS unreadable_time,
    count(*) - count(user_id) AS missing_user,
    count(*) - count(document_id) AS missing_document,
    count(*) - count(session_id) AS missing_session
FROM {{audit}}
GROUP BY ALL
