-- Means and shares over all notified users, rounded half-up.
SELECT n AS total_users, (200 * received + n) // (2 * n) / 100 AS avg_campaigns_per_user,
       (200 * clicked + n) // (2 * n) / 100 AS avg_clicks_per_user,
       (200 * acted + n) // (2 * n) / 100 AS avg_actions_per_user, clickers AS users_who_clicked, actors AS users_who_acted,
       (20000 * clickers + n) // nullif(2 * n, 0) / 100 AS user_click_rate,
       (20000 * actors + n) // nullif(2 * n, 0) / 100 AS user_action_rate
FROM (
    SELECT count(DISTINCT user_id) AS n, sum((campaign_id IS NOT NULL)::INTEGER) AS received,
           sum(clicked::INTEGER) AS clicked, sum(checked::INTEGER) AS acted,
           count(DISTINCT user_id) FILTER (clicks > 0) AS clickers, count(DISTINCT user_id) FILTER (checks > 0) AS actors
    FROM {{recipients}}
)
