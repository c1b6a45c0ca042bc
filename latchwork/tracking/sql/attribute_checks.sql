-- Well-formed checks with the whole days since their latest send.
SELECT request_id, campaign_id, user_id, lock_id, received_at,
       ((epoch_us(received_at) - epoch_us(max(sent_at))) // 86400000000)::INTEGER AS days_after_notification
FROM {{well_formed_checks}} JOIN notification_logs USING (campaign_id, user_id, lock_id)
WHERE sent_at <= received_at
GROUP BY request_id, campaign_id, user_id, lock_id, received_at
