-- Sent and failed messages per campaign.
SELECT campaign_id, count(*) FILTER (success) AS total_sent, count(*) FILTER (NOT success) AS total_failed
FROM {{settle_receipts}}
GROUP BY campaign_id
