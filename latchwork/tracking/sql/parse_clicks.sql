-- Each click request, parsed. An address is judged by its groups, with a final IPv4 part counting as two.
WITH pieces AS (
    SELECT DISTINCT request_id, user_agent, received_at,
           string_split(regexp_replace(split_part(path, '?', 1), '/$', ''), '/') AS parts,
           coalesce(nullif(forwarded_for, ''), nullif(remote_addr, '')) AS address
    FROM click_requests
), judged AS (
    SELECT *, try_cast(regexp_extract(parts[4], '^[+-]?[0-9]+') AS BIGINT) AS user_number,
           '((25[0-5]|(2[0-4]|1[0-9]|[1-9])?[0-9])\.){3}(25[0-5]|(2[0-4]|1[0-9]|[1-9])?[0-9])' AS ipv4,
           regexp_replace(regexp_replace(address, ':' || ipv4 || '$', ':0:0'), '[0-9a-fA-F]{1,4}', '0', 'g') AS shape,
           address IS NULL OR regexp_full_match(address, ipv4) OR shape = '0:0:0:0:0:0:0:0'
               OR (regexp_full_match(shape, '(0(:0)*)?::(0(:0)*)?') AND length(replace(shape, ':', '')) < 8) AS plain,
           coalesce(len(parts) = 4 AND parts[1] = '' AND lower(parts[2]) = 'track-click' AND strlen(parts[2]) = 11
               AND regexp_full_match(parts[3], '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
               AND user_number IS NOT NULL AND plain, false) AS valid
    FROM pieces
)
SELECT request_id, if(valid, NULL, 'invalid_value') AS reject_reason, if(valid, lower(parts[3]), NULL) AS campaign_id,
       if(valid, user_number, NULL) AS user_id, if(valid, address, NULL) AS ip_address,
       if(valid, user_agent, NULL) AS user_agent, received_at
FROM judged
