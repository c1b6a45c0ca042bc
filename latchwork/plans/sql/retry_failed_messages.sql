-- The receipts of retrying the passing failures of running campaigns, when every second batch times out.
WITH failed AS (
    SELECT campaign_id, user_id, lock_id
    FROM push_receipts ANTI JOIN notification_logs USING (campaign_id, user_id, lock_id)
    WHERE campaign_id IN (SELECT campaign_id FROM notification_campaigns WHERE status = 'running')
    GROUP BY ALL
    HAVING NOT bool_or(success)
       AND last(error_code ORDER BY sent_at NULLS FIRST, receipt_id) IN ('unavailable', 'rate_exceeded', 'batch_error')
), tokens AS (
    SELECT user_id, lock_id, last(fcm_id ORDER BY mapping_id) AS fcm_id FROM lock_user_mapping GROUP BY ALL
), batched AS (
    SELECT *, (row_number() OVER (ORDER BY campaign_id, lock_id, user_id) + 99) // 100 AS batch_no
    FROM failed JOIN tokens USING (user_id, lock_id)
    WHERE fcm_id IS NOT NULL
)
SELECT campaign_id, user_id, lock_id, fcm_id, batch_no, batch_no % 2 = 1 AND fcm_id <> '' AS success,
       CASE WHEN batch_no % 2 = 0 THEN 'batch_error' WHEN fcm_id = '' THEN 'invalid_token' END AS error_code,
       CASE WHEN batch_no % 2 = 0 THEN 'batch ' || batch_no || ' timed out' END AS error_text
FROM batched
