-- Consecutive log ids for the queued send-log rows.
SELECT write_id, (SELECT coalesce(max(id), 0) FROM notification_logs) + row_number() OVER (ORDER BY write_id) AS id
FROM (SELECT DISTINCT write_id FROM pending_writes WHERE target_table = 'notification_logs' AND operation = 'insert')
