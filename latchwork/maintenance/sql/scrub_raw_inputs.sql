-- The raw rows that name a user who asked for erasure, with their number of copies.
WITH erased AS (
    SELECT user_id FROM pending_writes WHERE target_table = 'app_users' AND operation = 'delete'
), bodies AS (
    SELECT request_id, json_type(try_cast(body AS JSON), '$.userId') AS kind, try_cast(body AS JSON) ->> '$.userId' AS text
    FROM check_bodies
), writes AS (
    SELECT *, if(json_type(try_cast(payload AS JSON), '$.email') = 'VARCHAR', try_cast(payload AS JSON) ->> '$.email', NULL) AS email
    FROM pending_writes
    WHERE NOT (target_table = 'app_users' AND operation = 'delete')
), named AS (
    SELECT 'click_requests' AS table_name, request_id AS row_id,
           try_cast(regexp_extract(path, '^/[tT][rR][aA][cC][kK]-[cC][lL][iI][cC][kK]/[^/]+/([+-]?[0-9]+)', 1) AS BIGINT) AS user_id
    FROM click_requests
    UNION ALL
    SELECT 'check_bodies', request_id, try_cast(text AS BIGINT) FROM bodies
    WHERE kind <> 'DOUBLE' AND regexp_full_match(text, '-?[0-9]+')
    UNION ALL
    SELECT 'pending_writes', write_id,
           (SELECT min(e.user_id) FROM erased e LEFT JOIN app_users u ON u.user_id = e.user_id
            WHERE e.user_id = w.user_id OR u.email = w.email)
    FROM writes w
)
SELECT table_name, row_id, min(user_id) AS user_id, count(*) AS removed_rows
FROM named
WHERE user_id IN (FROM erased)
GROUP BY table_name, row_id
