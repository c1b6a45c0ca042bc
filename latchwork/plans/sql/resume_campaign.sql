-- The messages of the newest running campaign once the outstanding ones are sent.
WITH resumed AS (
    SELECT campaign_id, strftime(created_at - to_days(threshold_days), '%Y-%m-%dT%H:%M:%S.%gZ') AS cutoff
    FROM notification_campaigns
    WHERE status = 'running' AND created_at IS NOT NULL
    ORDER BY created_at DESC, campaign_id DESC LIMIT 1
), done AS (
    SELECT lock_id, user_id, campaign_id, false AS attempted_now, bool_or(success) AS success
    FROM (
        SELECT campaign_id, lock_id, user_id, success FROM push_receipts
        UNION ALL SELECT campaign_id, lock_id, user_id, true FROM notification_logs
    ) SEMI JOIN resumed USING (campaign_id)
    GROUP BY lock_id, user_id, campaign_id
), stale AS (
    SELECT DISTINCT campaign_id, lock_id FROM resumed JOIN smart_locks ON battery_check_timestamp < cutoff
), outstanding AS (
    SELECT lock_id, user_id, campaign_id, true, fcm_id <> ''
    FROM stale JOIN {{reachable_mappings}} USING (lock_id) ANTI JOIN done USING (lock_id, user_id)
)
SELECT *, count(*) FILTER (success) OVER () AS total_sent, count(*) FILTER (NOT success) OVER () AS total_failed
FROM (FROM done UNION ALL FROM outstanding)
