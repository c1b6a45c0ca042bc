-- Runs of a user's clicks no more than 30 minutes apart.
WITH gaps AS (
    SELECT *, clicked_at > lag(clicked_at) OVER (PARTITION BY user_id ORDER BY clicked_at) + INTERVAL 30 MINUTE AS starts
    FROM notification_clicks WHERE clicked_at IS NOT NULL
)
SELECT user_id, min(clicked_at) AS session_start, max(clicked_at) AS last_click_at, count(*) AS click_count,
       count(DISTINCT campaign_id) AS campaign_count
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY clicked_at) AS session_no FROM gaps)
GROUP BY user_id, session_no
