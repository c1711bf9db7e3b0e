-- Facts that have a user and a time, with their day and week.
SELECT *, event_ts::DATE AS event_date, date_trunc('week', event_ts)::DATE AS week_start
FROM app_events
WHERE COLUMNS(['user_id', 'event_ts']) IS NOT NULL
