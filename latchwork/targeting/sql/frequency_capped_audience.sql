-- The audience with its campaigns of the last 28 days.
SELECT a.lock_id, a.user_id, count(DISTINCT campaign_id) AS recent_campaigns, max(sent_at) AS last_sent_at,
       count(DISTINCT campaign_id) >= 4 AS suppressed
FROM {{audience}} a
LEFT JOIN notification_logs l ON l.lock_id = a.lock_id AND l.user_id = a.user_id AND campaign_id IS NOT NULL
     AND sent_at >= TIMESTAMP '2024-02-07' AND sent_at < TIMESTAMP '2024-03-06'
GROUP BY a.lock_id, a.user_id
