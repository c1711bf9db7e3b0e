SELECT 'dau' AS report_name, event_date::VARCHAR AS item_key, dau::DOUBLE AS item_value
FROM {{daily_active_users}}
UNION ALL
SELECT 'dau_spikes', event_date::VARCHAR, dau FROM {{dau_spikes}}
UNION ALL
SELECT 'session_duration', user_id, avg_session_duration_seconds FROM {{avg_session_duration}}
UNION ALL
SELECT 'top_edited', document_id, edit_events FROM {{top_edited_documents}}
UNION ALL
SELECT 'shared_documents', user_id, distinct_documents_shared FROM {{shared_documents_per_user}}
UNION ALL
SELECT 'shared_never_edited', document_id, NULL FROM {{shared_never_edited}}
UNION ALL
SELECT 'sharers_without_edits', user_id, share_events FROM {{sharers_without_edits}}
