-- Stale locks without a usable token.
SELECT lock_id, count(user_id) AS mapped_users,
       CASE WHEN count(user_id) = 0 THEN 'no_user' WHEN count(fcm_id) = 0 THEN 'no_token' ELSE 'empty_token' END AS cause
FROM {{stale_locks}} LEFT JOIN lock_user_mapping USING (lock_id)
GROUP BY lock_id
HAVING coalesce(max(fcm_id), '') = ''
