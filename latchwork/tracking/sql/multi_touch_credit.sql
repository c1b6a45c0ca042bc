-- First-touch, last-touch and even credit from all pairs of a check and its sends of 28 days.
WITH touches AS (
    SELECT a.id AS check_id, list(l.campaign_id ORDER BY sent_at, l.id) AS campaigns
    FROM battery_check_actions a JOIN notification_logs l USING (user_id, lock_id)
    WHERE l.campaign_id IS NOT NULL AND sent_at BETWEEN checked_at - INTERVAL 28 DAY AND checked_at
    GROUP BY a.id
)
SELECT campaign_id, count(*) AS assisted_checks, count(*) FILTER (campaigns[1] = campaign_id) AS first_touch,
       count(*) FILTER (campaigns[-1] = campaign_id) AS last_touch, sum(1 / list_unique(campaigns)) AS even_credit
FROM (SELECT *, unnest(list_distinct(campaigns)) AS campaign_id FROM touches)
GROUP BY campaign_id
