-- Each dated message with its number for the user and lock, whether it was checked, and its first check after it.
SELECT campaign_id, user_id, lock_id, reminded_at, count(a.id) > 0 AS checked,
       min(checked_at) FILTER (checked_at >= reminded_at) AS answered_at,
       row_number() OVER (PARTITION BY user_id, lock_id ORDER BY reminded_at, campaign_id) AS reminder_no
FROM (
    SELECT campaign_id, user_id, lock_id, min(sent_at) AS reminded_at FROM notification_logs
    WHERE campaign_id IS NOT NULL AND sent_at IS NOT NULL GROUP BY ALL
) LEFT JOIN battery_check_actions a USING (campaign_id, user_id, lock_id)
GROUP BY campaign_id, user_id, lock_id, reminded_at
