-- Checked locks by their number of recipients.
SELECT recipients, count(*) AS lock_cases, count(checkers) AS checked_cases,
       count(*) FILTER (checkers > 1) AS double_checked_cases,
       (20000 * count(checkers) + count(*)) // (2 * count(*)) / 100 AS check_rate
FROM (SELECT campaign_id, lock_id, count(DISTINCT user_id) AS recipients FROM notification_logs GROUP BY ALL)
LEFT JOIN (SELECT campaign_id, lock_id, count(DISTINCT user_id) AS checkers FROM battery_check_actions GROUP BY ALL)
     USING (campaign_id, lock_id)
WHERE campaign_id IS NOT NULL
GROUP BY recipients
