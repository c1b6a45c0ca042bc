-- The outcome of each battery-check request.
WITH recorded AS (
    SELECT (SELECT coalesce(max(id), 0) FROM battery_check_actions) + row_number() OVER (ORDER BY request_id) AS action_id,
           * RENAME (received_at AS checked_at)
    FROM {{attribute_checks}}
)
SELECT request_id, coalesce(reject_reason, if(action_id IS NULL, 'notification_not_found', 'recorded')) AS outcome,
       recorded.* EXCLUDE (request_id)
FROM (SELECT request_id, reject_reason FROM {{validate_checks}}) LEFT JOIN recorded USING (request_id)
