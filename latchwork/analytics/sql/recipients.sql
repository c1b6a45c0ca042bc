-- Each notified campaign and user, with their responses in that campaign.
SELECT *, clicks IS NOT NULL AS clicked, checks IS NOT NULL AS checked
FROM (SELECT campaign_id, user_id, min(sent_at) AS first_sent, max(sent_at) AS last_sent FROM notification_logs GROUP BY ALL)
LEFT JOIN (
    SELECT campaign_id, user_id, count(*) AS clicks, max(clicked_at) AS last_clicked FROM notification_clicks GROUP BY ALL
) USING (campaign_id, user_id)
LEFT JOIN (
    SELECT campaign_id, user_id, count(*) AS checks, max(checked_at) AS last_checked FROM battery_check_actions GROUP BY ALL
) USING (campaign_id, user_id)
