-- Keys that repeat, counting queued writes.
WITH writes AS (SELECT DISTINCT * FROM pending_writes), keys AS (
    SELECT 'lock' AS key_name, lock_id::VARCHAR AS key_value FROM smart_locks
    UNION ALL SELECT 'email', email FROM app_users
    UNION ALL SELECT 'email', text FROM writes JOIN {{payload_fields}} USING (write_id)
              WHERE target_table = 'app_users' AND operation = 'insert' AND field = 'email'
    UNION ALL SELECT 'lock_user', lock_id || ':' || user_id FROM lock_user_mapping
    UNION ALL SELECT 'lock_user', lock_id || ':' || user_id FROM writes
              WHERE target_table = 'lock_user_mapping' AND operation = 'upsert'
    UNION ALL SELECT 'message', campaign_id || ':' || user_id || ':' || lock_id FROM notification_logs
)
SELECT key_name, key_value, count(*) AS row_count FROM keys WHERE key_value IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
