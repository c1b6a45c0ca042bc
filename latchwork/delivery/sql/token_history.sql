-- Runs of sends with one token, per user and lock.
WITH marked AS (
    SELECT *, fcm_id IS DISTINCT FROM lag(fcm_id) OVER (PARTITION BY user_id, lock_id ORDER BY sent_at, id) AS starts
    FROM notification_logs WHERE sent_at IS NOT NULL
), numbered AS (
    SELECT *, (count(*) FILTER (starts) OVER (PARTITION BY user_id, lock_id ORDER BY sent_at, id))::INTEGER AS version_no
    FROM marked
)
SELECT user_id, lock_id, version_no, fcm_id, min(sent_at) AS valid_from,
       lead(min(sent_at)) OVER (PARTITION BY user_id, lock_id ORDER BY version_no) AS valid_to, count(*) AS send_count
FROM numbered
GROUP BY user_id, lock_id, version_no, fcm_id
