-- The outcome of each click request.
WITH recorded AS (
    SELECT (SELECT coalesce(max(id), 0) FROM notification_clicks) + row_number() OVER (ORDER BY request_id) AS click_id, *
    FROM {{accepted_clicks}}
)
SELECT request_id, coalesce(reject_reason, if(click_id IS NULL, 'unknown_reference', 'recorded')) AS outcome,
       recorded.* EXCLUDE (request_id)
FROM (SELECT request_id, reject_reason FROM {{parse_clicks}}) LEFT JOIN recorded USING (request_id)
