-- A new log row for each delivered message that has none.
WITH missing AS (
    SELECT * FROM push_receipts ANTI JOIN notification_logs USING (campaign_id, user_id, lock_id)
    WHERE success
    QUALIFY row_number() OVER (PARTITION BY campaign_id, user_id, lock_id ORDER BY receipt_id) = 1
)
SELECT (SELECT coalesce(max(id), 0) FROM notification_logs) + row_number() OVER (ORDER BY receipt_id) AS id,
       campaign_id, user_id, lock_id, fcm_id, sent_at, 'sent' AS status
FROM missing
