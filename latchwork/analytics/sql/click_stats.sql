-- Clicks and clickers per campaign.
SELECT campaign_id, count(*) AS total_clicks, count(DISTINCT user_id) AS unique_clickers
FROM notification_clicks GROUP BY ALL
