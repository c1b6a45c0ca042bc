-- The outcome of each queued sign-up.
WITH signups AS MATERIALIZED {{conform_signups}}, inserted AS (
    SELECT write_id, (SELECT coalesce(max(user_id), 0) FROM app_users) + row_number() OVER (ORDER BY write_id) AS user_id,
           name, email, created_at
    FROM signups s
    WHERE reject_reason IS NULL AND NOT EXISTS (FROM app_users u WHERE u.email = s.email)
      AND NOT EXISTS (FROM signups o WHERE o.reject_reason IS NULL AND o.email = s.email AND o.write_id < s.write_id)
)
SELECT write_id,
       CASE WHEN reject_reason IS NOT NULL THEN 'invalid' WHEN user_id IS NULL THEN 'duplicate_email'
            ELSE 'inserted' END AS outcome,
       inserted.* EXCLUDE (write_id)
FROM (SELECT write_id, reject_reason FROM signups) LEFT JOIN inserted USING (write_id)
