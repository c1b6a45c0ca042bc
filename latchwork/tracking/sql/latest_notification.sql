-- The latest dated send of each message.
SELECT campaign_id, user_id, lock_id, id AS log_id, sent_at, fcm_id,
       count(*) OVER (PARTITION BY campaign_id, user_id, lock_id) AS send_count
FROM notification_logs
WHERE campaign_id IS NOT NULL AND sent_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY campaign_id, user_id, lock_id ORDER BY sent_at DESC, id DESC) = 1
