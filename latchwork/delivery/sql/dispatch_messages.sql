-- The receipts when every third batch fails and empty tokens are refused.
SELECT lock_id, user_id, batch_no, batch_no % 3 <> 0 AND fcm_id <> '' AS success,
       CASE WHEN batch_no % 3 = 0 THEN 'batch_error' WHEN fcm_id = '' THEN 'invalid_token' END AS error_code
FROM {{numbered_messages}}
