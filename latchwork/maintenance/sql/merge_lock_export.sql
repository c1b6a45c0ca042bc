-- The lock table after its newest documents are applied.
WITH scanned AS (
    SELECT lock_id, max(battery_check_timestamp) AS text, true AS known FROM smart_locks GROUP BY lock_id
), changed AS (
    SELECT * FROM {{lock_documents}} WHERE lock_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lock_id ORDER BY exported_at DESC, line_id DESC) = 1
)
SELECT lock_id, if(line_id IS NULL, text, changed.battery_check_timestamp) AS battery_check_timestamp,
       CASE WHEN known IS NULL THEN 'inserted'
            WHEN line_id IS NOT NULL AND changed.battery_check_timestamp IS DISTINCT FROM text THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM scanned FULL JOIN changed USING (lock_id)
