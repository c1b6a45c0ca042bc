-- Each click with the latest send before it.
WITH sends AS (
    SELECT campaign_id, user_id, sent_at, max(id) AS log_id FROM notification_logs WHERE sent_at IS NOT NULL GROUP BY ALL
)
SELECT id AS click_id,
       CASE WHEN log_id IS NOT NULL THEN 'attributed'
            WHEN EXISTS (FROM notification_logs l WHERE l.campaign_id = c.campaign_id AND l.user_id = c.user_id)
            THEN 'no_earlier_send'
            ELSE 'not_notified' END AS attribution,
       log_id, (epoch_us(clicked_at) - epoch_us(sent_at)) // 1000000 AS delay_seconds
FROM notification_clicks c
ASOF LEFT JOIN sends s ON s.campaign_id = c.campaign_id AND s.user_id = c.user_id AND clicked_at >= sent_at
