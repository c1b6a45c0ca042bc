-- The send log.
SELECT id, campaign_id, user_id, lock_id, fcm_id, sent_at, status FROM notification_logs
