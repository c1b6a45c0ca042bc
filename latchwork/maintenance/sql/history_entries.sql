-- Every row that belongs to a user's history.
SELECT 'lock_user_mapping' AS source, 1 AS kind_no, 'access' AS kind, mapping_id AS row_id, user_id,
       NULL::VARCHAR AS campaign_id, created_at AS happened_at
FROM lock_user_mapping
UNION ALL SELECT 'notification_logs', 2, 'send', id, user_id, campaign_id, sent_at FROM notification_logs
UNION ALL SELECT 'notification_clicks', 3, 'click', id, user_id, campaign_id, clicked_at FROM notification_clicks
UNION ALL SELECT 'battery_check_actions', 4, 'check', id, user_id, campaign_id, checked_at FROM battery_check_actions
