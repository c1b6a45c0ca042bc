-- Each campaign's counts over the events up to the end of each load.
WITH loads (load_no, ends) AS (
    VALUES (1, TIMESTAMP '2023-12-01'), (2, TIMESTAMP '2024-02-05'), (3, TIMESTAMP 'infinity')
), events AS (
    SELECT campaign_id, user_id, clicked_at AS happened_at, true AS is_click FROM notification_clicks
    UNION ALL SELECT campaign_id, user_id, checked_at, false FROM battery_check_actions
)
SELECT load_no, c.campaign_id, count(*) FILTER (is_click) AS total_clicks,
       count(DISTINCT user_id) FILTER (is_click) AS unique_clickers, count(*) FILTER (NOT is_click) AS total_battery_checks,
       count(DISTINCT user_id) FILTER (NOT is_click) AS unique_battery_checkers
FROM (SELECT campaign_id, unnest([1, 2, 3]) AS load_no FROM notification_campaigns) c
JOIN loads USING (load_no)
LEFT JOIN events e ON e.campaign_id = c.campaign_id AND coalesce(happened_at, TIMESTAMP '-infinity') < ends
GROUP BY load_no, c.campaign_id
