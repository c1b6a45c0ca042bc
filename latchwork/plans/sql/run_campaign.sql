-- The log rows and totals of a campaign in which every third batch fails and empty tokens are refused.
SELECT lock_id, user_id, fcm_id, (SELECT coalesce(max(id), 0) FROM notification_logs) + message_no AS log_id,
       '00000000-0000-4000-8000-000000000001' AS campaign_id, 'completed' AS campaign_status,
       count(*) FILTER (success) OVER () AS total_sent, count(*) FILTER (NOT success) OVER () AS total_failed
FROM (SELECT *, batch_no % 3 <> 0 AND fcm_id <> '' AS success FROM {{numbered_messages}})
QUALIFY success
