-- Checks and checking users per campaign.
SELECT campaign_id, count(*) AS total_actions, count(DISTINCT user_id) AS unique_actors
FROM battery_check_actions GROUP BY ALL
