-- Each campaign's funnel. (20000 * n + d) // (2 * d) is the percentage n / d in hundredths, rounded half-up.
WITH counted AS (
    SELECT c.* EXCLUDE (completed_at, status),
           (SELECT count(*) FROM notification_clicks e WHERE e.campaign_id = c.campaign_id) AS total_clicks,
           (SELECT count(DISTINCT user_id) FROM notification_clicks e WHERE e.campaign_id = c.campaign_id)
               AS unique_clickers,
           (SELECT count(*) FROM battery_check_actions e WHERE e.campaign_id = c.campaign_id) AS total_battery_checks,
           (SELECT count(DISTINCT user_id) FROM battery_check_actions e WHERE e.campaign_id = c.campaign_id)
               AS unique_battery_checkers
    FROM notification_campaigns c
)
SELECT *,
       if(total_sent > 0, (20000 * total_clicks + total_sent) // (2 * total_sent), 0) / 100 AS click_through_rate,
       if(total_sent > 0, (20000 * unique_battery_checkers + total_sent) // (2 * total_sent), 0) / 100 AS conversion_rate
FROM counted
