-- The mapping table after each pair's newest valid write.
WITH deciding AS (
    SELECT lock_id, user_id, write_id, operation, queued_at, text
    FROM pending_writes JOIN {{payload_fields}} USING (write_id)
    WHERE target_table = 'lock_user_mapping' AND field = 'fcm_id' AND lock_id IS NOT NULL AND user_id IS NOT NULL
      AND (operation = 'delete' OR operation = 'upsert' AND NOT mistyped AND coalesce(length(text), 0) <= 255
           AND user_id IN (SELECT user_id FROM app_users))
    QUALIFY row_number() OVER (PARTITION BY lock_id, user_id ORDER BY queued_at DESC, write_id DESC) = 1
)
SELECT lock_id, user_id,
       coalesce(m.mapping_id, (SELECT coalesce(max(mapping_id), 0) FROM lock_user_mapping)
                              + row_number() OVER (PARTITION BY m.mapping_id ORDER BY write_id)) AS mapping_id,
       if(operation IS NULL, fcm_id, text) AS fcm_id, if(m.mapping_id IS NULL, queued_at, created_at) AS created_at,
       coalesce(queued_at, updated_at) AS updated_at
FROM lock_user_mapping m FULL JOIN deciding USING (lock_id, user_id)
WHERE operation IS DISTINCT FROM 'delete'
