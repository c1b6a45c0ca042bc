-- Sends without a check in the eight days after them.
SELECT id AS log_id, campaign_id, user_id, lock_id, sent_at + INTERVAL 8 DAY AS due_at
FROM notification_logs l
WHERE campaign_id IS NOT NULL AND due_at <= TIMESTAMP '2024-03-06' AND NOT EXISTS (
    FROM battery_check_actions a
    WHERE a.campaign_id = l.campaign_id AND a.user_id = l.user_id AND a.lock_id = l.lock_id
      AND checked_at >= sent_at AND checked_at < sent_at + INTERVAL 8 DAY
)
