-- Each exported document with its lock, null if the document is invalid, and its check time if that is a string.
SELECT line_id, exported_at, item_json,
       CASE WHEN json_type(document, '$.lock_id') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
             AND regexp_full_match(document ->> '$.lock_id', '-?[0-9]+')
            THEN try_cast(document ->> '$.lock_id' AS BIGINT) END AS lock_id,
       CASE WHEN json_type(document, '$.battery_check_timestamp') = 'VARCHAR'
            THEN document ->> '$.battery_check_timestamp' END AS battery_check_timestamp
FROM (SELECT *, try_cast(item_json AS JSON) AS document FROM lock_export)
