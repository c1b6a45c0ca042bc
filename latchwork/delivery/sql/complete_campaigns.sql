-- The campaign table with its running campaigns closed.
SELECT * FROM notification_campaigns WHERE status IS DISTINCT FROM 'running'
UNION ALL
SELECT campaign_id, campaign_type, created_at, TIMESTAMP '2024-03-06', threshold_days,
       coalesce(t.total_sent, 0), coalesce(t.total_failed, 0), 'completed'
FROM notification_campaigns LEFT JOIN {{delivery_totals}} t USING (campaign_id)
WHERE status = 'running'
