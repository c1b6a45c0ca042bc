-- The audience with its messages per user and per lock.
SELECT *, count(*) OVER (PARTITION BY user_id) AS user_messages, count(*) OVER (PARTITION BY lock_id) AS lock_recipients
FROM {{audience}}
