-- The funnel rolled up by type, threshold and month.
WITH facts AS (
    SELECT campaign_id, 1 AS campaign, total_sent AS sent FROM notification_campaigns
    UNION ALL BY NAME SELECT campaign_id, id AS click, user_id AS clicker FROM notification_clicks
    UNION ALL BY NAME SELECT campaign_id, id AS battery_check, user_id AS checker FROM battery_check_actions
)
SELECT (3 - grouping(campaign_type) - grouping(threshold_days) - grouping(month_start))::INTEGER AS depth,
       campaign_type, threshold_days, month_start, count(campaign) AS campaigns,
       coalesce(sum(sent), 0)::BIGINT AS total_sent, count(click) AS total_clicks,
       count(DISTINCT clicker) AS unique_clickers, count(battery_check) AS total_checks,
       count(DISTINCT checker) AS unique_checkers
FROM facts
JOIN (SELECT *, date_trunc('month', created_at)::DATE AS month_start FROM notification_campaigns) USING (campaign_id)
GROUP BY ROLLUP (campaign_type, threshold_days, month_start)
HAVING count(campaign) > 0
