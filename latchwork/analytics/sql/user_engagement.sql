-- Each notified user's campaigns and latest events.
SELECT user_id, count(campaign_id) AS campaigns_received, count(clicks) AS campaigns_clicked,
       count(checks) AS campaigns_acted_upon, max(last_sent) AS last_notification_received,
       max(last_clicked) AS last_click, max(last_checked) AS last_battery_check
FROM {{recipients}}
GROUP BY user_id
