-- Reachable mappings of stale locks.
SELECT lock_id, user_id, fcm_id FROM {{reachable_mappings}} JOIN {{stale_locks}} USING (lock_id)
