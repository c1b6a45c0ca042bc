-- Clicks per campaign and platform.
WITH clicks AS (
    SELECT *, translate(user_agent, 'ABDINORST', 'abdinorst') AS agent,
           EXISTS (FROM battery_check_actions a WHERE a.campaign_id = c.campaign_id AND a.user_id = c.user_id) AS checked
    FROM notification_clicks c
    WHERE campaign_id IS NOT NULL
)
SELECT campaign_id,
       CASE WHEN coalesce(agent, '') = '' THEN 'unknown' WHEN contains(agent, 'bot') THEN 'robot'
            WHEN contains(agent, 'android') THEN 'android' WHEN contains(agent, 'ios') THEN 'ios' ELSE 'other' END AS platform,
       count(*) AS total_clicks, count(DISTINCT user_id) AS unique_clickers,
       count(DISTINCT user_id) FILTER (checked) AS checking_clickers
FROM clicks
GROUP BY 1, 2
