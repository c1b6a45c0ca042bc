-- Check texts that are missing, unreadable, misjudged or in the future.
SELECT lock_id, text AS battery_check_timestamp, coalesce(text < '2024-02-05T00:00:00.000Z', false) AS stale_as_text,
       {{text_as_instant}} AS checked_at,
       CASE WHEN text IS NULL THEN 'never_checked' WHEN checked_at IS NULL THEN 'unreadable'
            WHEN stale_as_text AND checked_at >= TIMESTAMP '2024-02-05' THEN 'wrongly_stale'
            WHEN NOT stale_as_text AND checked_at < TIMESTAMP '2024-02-05' THEN 'wrongly_fresh'
            WHEN checked_at > TIMESTAMP '2024-03-06' THEN 'in_future' END AS finding
FROM (SELECT DISTINCT lock_id, battery_check_timestamp AS text FROM smart_locks)
WHERE finding IS NOT NULL
