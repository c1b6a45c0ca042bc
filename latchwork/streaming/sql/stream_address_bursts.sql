-- Addresses with three clicks or more in a sliding ten-minute period.
SELECT ip_address, period_start, count(*) AS click_count, count(DISTINCT user_id) AS user_count
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, clicked_at) - to_minutes(unnest([0, 5])) AS period_start
    FROM notification_clicks WHERE clicked_at IS NOT NULL AND ip_address IS NOT NULL
)
GROUP BY 1, 2
HAVING count(*) >= 3
