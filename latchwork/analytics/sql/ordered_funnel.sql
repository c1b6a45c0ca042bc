-- Users per campaign by how far they went, in order.
WITH clicked AS (
    SELECT *, (SELECT min(clicked_at) FROM notification_clicks c
               WHERE c.campaign_id = r.campaign_id AND c.user_id = r.user_id AND clicked_at >= first_sent) AS first_click
    FROM {{recipients}} r
    WHERE campaign_id IS NOT NULL AND first_sent IS NOT NULL
)
SELECT campaign_id, count(*) AS notified_users, count(first_click) AS clicked_users,
       count(*) FILTER (last_checked >= first_click) AS converted_users,
       count(*) FILTER (last_checked >= first_sent AND (last_checked >= first_click) IS NOT TRUE) AS direct_users
FROM clicked
GROUP BY campaign_id
