-- Responses by the reminder's number.
SELECT reminder_no, count(*) AS reminders, count(has_click) AS clicked, count(*) FILTER (r.checked) AS checked,
       (20000 * count(*) FILTER (r.checked) + count(*)) // (2 * count(*)) / 100 AS check_rate
FROM {{reminders}} r
LEFT JOIN (SELECT DISTINCT campaign_id, user_id, true AS has_click FROM notification_clicks) USING (campaign_id, user_id)
GROUP BY reminder_no
