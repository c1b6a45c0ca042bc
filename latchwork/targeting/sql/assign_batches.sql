-- Each message's batch, and when it would go out at one batch a second.
SELECT lock_id, user_id, message_no, batch_no, (count(*) OVER (PARTITION BY batch_no))::INTEGER AS batch_size,
       TIMESTAMP '2024-03-06' + to_seconds(batch_no - 1) AS planned_at
FROM {{numbered_messages}}
