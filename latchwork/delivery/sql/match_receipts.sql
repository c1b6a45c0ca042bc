-- Each logged send with what the receipts say about its message.
SELECT id AS log_id, campaign_id, user_id, lock_id, attempts IS NOT NULL AS has_receipt,
       coalesce(success, false) AS success
FROM notification_logs LEFT JOIN {{settle_receipts}} USING (campaign_id, user_id, lock_id)
