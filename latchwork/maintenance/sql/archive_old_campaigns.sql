-- The tier and extent of each campaign's events.
WITH events AS (
    SELECT 'notification_logs' AS table_name, id, campaign_id, user_id FROM notification_logs
    UNION ALL SELECT 'notification_clicks', id, campaign_id, user_id FROM notification_clicks
    UNION ALL SELECT 'battery_check_actions', id, campaign_id, user_id FROM battery_check_actions
)
SELECT table_name, campaign_id,
       if(status IN ('completed', 'failed') AND created_at < TIMESTAMP '2024-01-10', 'archive', 'live') AS tier,
       count(*) AS row_count, count(DISTINCT user_id) AS user_count, min(id) AS min_id, max(id) AS max_id
FROM events LEFT JOIN notification_campaigns USING (campaign_id)
GROUP BY 1, 2, 3
