-- The final outcome of each message.
SELECT campaign_id, user_id, lock_id, count(DISTINCT receipt_id) AS attempts, bool_or(r.success) AS success,
       min(sent_at) FILTER (r.success) AS delivered_at,
       CASE WHEN NOT bool_or(r.success) THEN last(r.error_code ORDER BY sent_at NULLS FIRST, receipt_id) END AS error_code
FROM push_receipts r
GROUP BY campaign_id, user_id, lock_id
