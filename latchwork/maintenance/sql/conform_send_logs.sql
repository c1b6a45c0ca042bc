-- Queued send-log rows, typed or with their reason for rejection.
WITH judged AS (
    SELECT write_id,
           CASE WHEN bool_or(mistyped OR field = 'sent_at' AND text IS NOT NULL AND instant IS NULL OR field = 'campaign_id'
                             AND NOT regexp_full_match(text, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'))
                THEN 'bad_type'
                WHEN user_id IS NULL OR lock_id IS NULL OR bool_or(field = 'fcm_id' AND text IS NULL) THEN 'null_value'
                WHEN bool_or(length(text) > if(field = 'status', 20, 255)) THEN 'too_long' END AS reject_reason,
           lower(max(text) FILTER (field = 'campaign_id')) AS campaign_id, user_id, lock_id,
           max(text) FILTER (field = 'fcm_id') AS fcm_id,
           max(if(kind = 'ABSENT', queued_at, instant)) FILTER (field = 'sent_at') AS sent_at,
           max(if(kind = 'ABSENT', 'sent', text)) FILTER (field = 'status') AS status
    FROM pending_writes JOIN {{payload_fields}} USING (write_id)
    WHERE target_table = 'notification_logs' AND operation = 'insert'
      AND field IN ('campaign_id', 'fcm_id', 'sent_at', 'status')
    GROUP BY write_id, user_id, lock_id
)
SELECT * FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT write_id, reject_reason FROM judged WHERE reject_reason IS NOT NULL
