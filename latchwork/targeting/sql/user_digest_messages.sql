-- Each device's number of stale locks and the five most overdue.
SELECT user_id, fcm_id, count(*) AS lock_count,
       array_to_string(list(lock_id ORDER BY battery_check_timestamp, lock_id)[1:5], ',') AS named_locks,
       min(battery_check_timestamp) AS oldest_check
FROM {{reachable_mappings}} JOIN {{stale_locks}} USING (lock_id)
GROUP BY user_id, fcm_id
