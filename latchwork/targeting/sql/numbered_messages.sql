-- The audience in sending order, with batches of 100.
SELECT *, row_number() OVER (ORDER BY lock_id, user_id) AS message_no, (message_no + 99) // 100 AS batch_no
FROM {{audience}}
