-- What the six tables hold once the queued users are erased.
WITH stored AS (
    SELECT 'app_users' AS table_name, user_id FROM app_users
    UNION ALL BY NAME SELECT 'lock_user_mapping' AS table_name, user_id FROM lock_user_mapping
    UNION ALL BY NAME SELECT 'notification_logs' AS table_name, user_id, campaign_id FROM notification_logs
    UNION ALL BY NAME SELECT 'battery_check_actions' AS table_name, user_id, campaign_id FROM battery_check_actions
    UNION ALL BY NAME SELECT 'push_receipts' AS table_name, user_id, campaign_id FROM push_receipts
    UNION ALL BY NAME
    SELECT 'notification_clicks' AS table_name, user_id, campaign_id, coalesce(ip_address, user_agent) AS device
    FROM notification_clicks
), erased AS (
    SELECT DISTINCT user_id, true AS gone FROM pending_writes WHERE target_table = 'app_users' AND operation = 'delete'
)
SELECT table_name, campaign_id, count(*) AS row_count, count(DISTINCT user_id) FILTER (gone IS NULL) AS user_count,
       count(gone) AS anonymous_rows, count(device) FILTER (gone IS NULL) AS device_rows
FROM stored LEFT JOIN erased USING (user_id)
WHERE gone IS NULL OR table_name = 'notification_clicks'
GROUP BY table_name, campaign_id
