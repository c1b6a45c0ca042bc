-- Stored totals against the send log.
SELECT campaign_id, total_sent, count(id) AS log_rows,
       count(DISTINCT (user_id, lock_id)) FILTER (id IS NOT NULL) AS logged_messages,
       coalesce(total_sent, 0) - logged_messages AS gap,
       CASE WHEN campaign_type IS NULL THEN 'unlisted' WHEN gap > 0 THEN 'logs_missing' WHEN gap < 0 THEN 'total_too_low'
            ELSE 'ok' END AS finding
FROM notification_campaigns FULL JOIN notification_logs USING (campaign_id)
WHERE campaign_id IS NOT NULL
GROUP BY campaign_id, campaign_type, total_sent
