-- Checks without a logged send, held against the successful receipts.
SELECT request_id, c.campaign_id, c.user_id, c.lock_id, count(sent_at) > 0 AS recovered,
       (min(epoch_us(received_at) - epoch_us(sent_at)) // 86400000000)::INTEGER AS days_after_notification
FROM {{unmatched_checks}} c
LEFT JOIN push_receipts r ON r.campaign_id = c.campaign_id AND r.user_id = c.user_id AND r.lock_id = c.lock_id
     AND success AND sent_at <= received_at
GROUP BY request_id, c.campaign_id, c.user_id, c.lock_id
