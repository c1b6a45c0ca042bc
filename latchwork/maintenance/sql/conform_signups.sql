-- Queued sign-ups, typed.
SELECT write_id,
       CASE WHEN bool_or(mistyped OR field = 'created_at' AND text IS NOT NULL AND instant IS NULL) THEN 'bad_type'
            WHEN max(length(text)) > 255 THEN 'too_long' END AS reject_reason,
       max(text) FILTER (field = 'name') AS name, max(text) FILTER (field = 'email') AS email,
       max(if(kind = 'ABSENT', queued_at, instant)) FILTER (field = 'created_at') AS created_at
FROM pending_writes JOIN {{payload_fields}} USING (write_id)
WHERE target_table = 'app_users' AND operation = 'insert' AND field IN ('name', 'email', 'created_at')
GROUP BY write_id
