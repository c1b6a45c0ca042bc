-- Each battery-check request, parsed.
WITH fields AS (
    SELECT request_id, received_at, field, json_type(try_cast(body AS JSON), '$.' || field) AS kind,
           try_cast(body AS JSON) ->> ('$.' || field) AS text
    FROM (SELECT DISTINCT *, unnest(['campaignId', 'userId', 'lockId']) AS field FROM check_bodies)
), judged AS (
    SELECT *,
           CASE coalesce(kind, 'NULL') WHEN 'NULL' THEN true WHEN 'VARCHAR' THEN text = '' WHEN 'BOOLEAN' THEN text = 'false'
                ELSE try_cast(text AS DOUBLE) = 0 END AS blank,
           CASE field WHEN 'campaignId' THEN regexp_full_match(text, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
                ELSE kind <> 'DOUBLE' AND regexp_full_match(text, '-?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL
           END AS valid
    FROM fields
)
SELECT request_id,
       CASE WHEN bool_or(blank) THEN 'missing_parameter' WHEN NOT bool_and(valid) THEN 'invalid_value' END AS reject_reason,
       if(reject_reason IS NULL, lower(max(text) FILTER (field = 'campaignId')), NULL) AS campaign_id,
       if(reject_reason IS NULL, max(text) FILTER (field = 'userId'), NULL)::BIGINT AS user_id,
       if(reject_reason IS NULL, max(text) FILTER (field = 'lockId'), NULL)::BIGINT AS lock_id,
       received_at
FROM judged
GROUP BY request_id, received_at
