-- The ten users per campaign with the most unchecked locks.
WITH users AS (
    SELECT campaign_id, l.user_id, count(DISTINCT lock_id) AS reminded_locks,
           count(DISTINCT lock_id) FILTER (a.id IS NULL) AS unchecked_locks
    FROM notification_logs l LEFT JOIN battery_check_actions a USING (campaign_id, lock_id)
    WHERE campaign_id IS NOT NULL
    GROUP BY ALL
)
SELECT campaign_id,
       (row_number() OVER (PARTITION BY campaign_id ORDER BY unchecked_locks DESC, user_id))::INTEGER AS user_rank,
       user_id, reminded_locks, unchecked_locks
FROM users
WHERE unchecked_locks > 0
QUALIFY user_rank <= 10
