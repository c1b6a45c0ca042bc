-- All rows of the least and the greatest user, and of the least and the greatest lock, that have a battery check.
WITH activity AS (
    SELECT 'lock_user_mapping' AS table_name, mapping_id AS row_id, user_id, lock_id, NULL::VARCHAR AS campaign_id,
           created_at AS happened_at
    FROM lock_user_mapping
    UNION ALL SELECT 'notification_logs', id, user_id, lock_id, campaign_id, sent_at FROM notification_logs
    UNION ALL SELECT 'notification_clicks', id, user_id, NULL, campaign_id, clicked_at FROM notification_clicks
    UNION ALL SELECT 'battery_check_actions', id, user_id, lock_id, campaign_id, checked_at FROM battery_check_actions
)
SELECT 'user' AS lookup_by, * FROM activity
WHERE user_id IN (SELECT unnest([min(user_id), max(user_id)]) FROM battery_check_actions)
UNION ALL
SELECT 'lock', * FROM activity WHERE lock_id IN (SELECT unnest([min(lock_id), max(lock_id)]) FROM battery_check_actions)
