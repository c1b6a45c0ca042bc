-- All dated sends, clicks and checks.
SELECT * FROM (
    SELECT 'send' AS kind, campaign_id, user_id, sent_at AS happened_at FROM notification_logs
    UNION ALL SELECT 'click', campaign_id, user_id, clicked_at FROM notification_clicks
    UNION ALL SELECT 'check', campaign_id, user_id, checked_at FROM battery_check_actions
) WHERE happened_at IS NOT NULL
