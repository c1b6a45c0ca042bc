-- Each field that a queued write's payload can have: its JSON type, its text if it is a string, and that as an instant.
SELECT write_id, field, coalesce(json_type(try_cast(payload AS JSON), '$.' || field), 'ABSENT') AS kind,
       json_type(try_cast(payload AS JSON)) IS DISTINCT FROM 'OBJECT' OR kind NOT IN ('ABSENT', 'NULL', 'VARCHAR') AS mistyped,
       CASE WHEN kind = 'VARCHAR' THEN try_cast(payload AS JSON) ->> ('$.' || field) END AS text,
       {{text_as_instant}} AS instant
FROM (
    SELECT DISTINCT write_id, payload,
           unnest(['name', 'email', 'created_at', 'campaign_id', 'fcm_id', 'sent_at', 'status']) AS field
    FROM pending_writes
)
