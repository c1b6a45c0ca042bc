-- Locks that are stale by their newest document or, without one, by the scan.
WITH changed AS (
    SELECT lock_id, battery_check_timestamp, line_id FROM {{lock_documents}} WHERE lock_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lock_id ORDER BY exported_at DESC, line_id DESC) = 1
)
SELECT * FROM changed WHERE battery_check_timestamp < '2024-02-05T00:00:00.000Z'
UNION ALL BY NAME
SELECT * FROM {{stale_locks}} ANTI JOIN changed USING (lock_id)
