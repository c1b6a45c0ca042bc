-- The outcome of each queued send-log row, and the log row that it became.
WITH conformed AS MATERIALIZED {{conform_send_logs}}, appended AS (
    SELECT write_id, (SELECT coalesce(max(id), 0) FROM notification_logs) + row_number() OVER (ORDER BY write_id) AS log_id,
           campaign_id, user_id, lock_id, fcm_id, sent_at, status
    FROM conformed
    WHERE reject_reason IS NULL AND user_id IN (SELECT user_id FROM app_users)
      AND (campaign_id IS NULL OR campaign_id IN (SELECT campaign_id FROM notification_campaigns))
)
SELECT write_id, coalesce(reject_reason, if(log_id IS NULL, 'unknown_reference', 'appended')) AS outcome,
       appended.* EXCLUDE (write_id)
FROM (SELECT write_id, reject_reason FROM conformed) LEFT JOIN appended USING (write_id)
