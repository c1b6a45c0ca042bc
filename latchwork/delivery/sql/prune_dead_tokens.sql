-- Mappings whose token's last decisive receipt is a failure.
WITH verdicts AS (
    SELECT fcm_id, receipt_id, success FROM push_receipts
    WHERE success OR error_code IN ('unregistered_token', 'invalid_token')
    QUALIFY row_number() OVER (PARTITION BY fcm_id ORDER BY sent_at DESC NULLS LAST, receipt_id DESC) = 1
)
SELECT mapping_id, lock_id, user_id, fcm_id AS dead_token, receipt_id
FROM lock_user_mapping JOIN verdicts USING (fcm_id)
WHERE NOT success
