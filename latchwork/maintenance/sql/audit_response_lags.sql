-- Checks whose stored lag differs from the one that the log gives.
SELECT a.id AS action_id, days_after_notification AS stored_days,
       (min(epoch_us(checked_at) - epoch_us(sent_at)) // 86400000000)::INTEGER AS expected_days,
       CASE WHEN expected_days IS NULL THEN 'no_send' WHEN stored_days IS NULL THEN 'lag_missing'
            WHEN stored_days <> expected_days THEN 'lag_differs' END AS finding
FROM battery_check_actions a
LEFT JOIN notification_logs l
     ON l.campaign_id = a.campaign_id AND l.user_id = a.user_id AND l.lock_id = a.lock_id AND sent_at <= checked_at
GROUP BY a.id, days_after_notification
HAVING finding IS NOT NULL
