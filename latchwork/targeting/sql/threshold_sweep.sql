-- The size of a campaign under each threshold.
WITH thresholds AS (
    SELECT threshold_days, strftime(DATE '2024-03-06' - threshold_days, '%Y-%m-%dT00:00:00.000Z') AS cutoff
    FROM unnest([7, 14, 30, 45, 60, 90]) AS listed(threshold_days)
)
SELECT threshold_days, cutoff, count(DISTINCT l.lock_id) AS stale_locks, count(m.user_id) AS messages,
       count(DISTINCT m.user_id) AS reached_users, count(DISTINCT m.lock_id) AS reached_locks,
       ceil(count(m.user_id) / 100)::BIGINT AS batches
FROM thresholds
LEFT JOIN (SELECT lock_id, min(battery_check_timestamp) AS oldest FROM smart_locks GROUP BY 1) l ON oldest < cutoff
LEFT JOIN {{reachable_mappings}} m ON m.lock_id = l.lock_id
GROUP BY threshold_days, cutoff
