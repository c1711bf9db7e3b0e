-- Audit rows with the instant of their time text, and the text itself as time_text.
SELECT
    * EXCLUDE (event_ts),
    event_ts AS time_text,
    CASE
        WHEN regexp_full_match(
            event_ts,
            '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?'
        )
        THEN TRY_CAST(regexp_replace(event_ts, '^(.{16})([Z+-])', '\1:00\2') AS TIMESTAMPTZ)
    END AS event_ts
FROM raw_events
