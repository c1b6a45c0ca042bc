-- Locks with a check text before the 30-day cutoff.
SELECT lock_id, min(battery_check_timestamp) AS battery_check_timestamp
FROM smart_locks
GROUP BY lock_id
HAVING min(battery_check_timestamp) < '2024-02-05T00:00:00.000Z'
