-- The row of a campaign that was just opened, with the size of its outbox.
SELECT '00000000-0000-4000-8000-000000000001' AS campaign_id, 'battery_reminder' AS campaign_type,
       TIMESTAMP '2024-03-06' AS created_at, NULL::TIMESTAMP AS completed_at, 30 AS threshold_days,
       0::BIGINT AS total_sent, 0::BIGINT AS total_failed, 'running' AS status,
       count(*) AS queued_messages, (count(*) + 99) // 100 AS queued_batches
FROM {{audience}}
