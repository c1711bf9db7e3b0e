SELECT
    grain,
    date_trunc(grain, event_ts::DATE)::DATE AS period_start,
    event_type,
    count(*) AS n_events,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT document_id) AS n_documents
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM app_events)
WHERE event_ts IS NOT NULL
GROUP BY grain, period_start, ROLLUP (event_type)
