-- Attempts and message outcomes per campaign.
SELECT campaign_id, count(DISTINCT receipt_id) AS attempts, total_sent, total_failed, max(sent_at) AS last_attempt_at
FROM push_receipts JOIN {{delivery_totals}} USING (campaign_id)
GROUP BY campaign_id, total_sent, total_failed
