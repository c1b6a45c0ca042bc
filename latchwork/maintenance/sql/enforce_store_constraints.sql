-- Whether each row of the six tables is admitted. An address is judged by its groups; a final IPv4 part counts as two.
WITH given AS (
    SELECT 'app_users' AS table_name, user_id AS id, greatest(length(name), length(email)) > 255 AS too_long,
           email AS unique_key
    FROM app_users
    UNION ALL BY NAME
    SELECT 'notification_campaigns' AS table_name, campaign_id, lower(campaign_id) AS unique_key,
           campaign_id IS NULL OR campaign_type IS NULL OR threshold_days IS NULL AS has_null,
           length(campaign_type) > 50 OR length(status) > 20 AS too_long
    FROM notification_campaigns
    UNION ALL BY NAME
    SELECT 'lock_user_mapping' AS table_name, mapping_id AS id, user_id, user_id IS NULL OR lock_id IS NULL AS has_null,
           length(fcm_id) > 255 AS too_long, lock_id || ':' || user_id AS unique_key
    FROM lock_user_mapping
    UNION ALL BY NAME
    SELECT 'notification_logs' AS table_name, id, campaign_id, user_id,
           user_id IS NULL OR lock_id IS NULL OR fcm_id IS NULL AS has_null,
           length(fcm_id) > 255 OR length(status) > 20 AS too_long
    FROM notification_logs
    UNION ALL BY NAME
    SELECT 'notification_clicks' AS table_name, id, campaign_id, user_id, user_id IS NULL AS has_null, ip_address
    FROM notification_clicks
    UNION ALL BY NAME
    SELECT 'battery_check_actions' AS table_name, id, campaign_id, user_id, user_id IS NULL OR lock_id IS NULL AS has_null
    FROM battery_check_actions
), ruled AS (
    SELECT *, '((25[0-5]|(2[0-4]|1[0-9]|[1-9])?[0-9])\.){3}(25[0-5]|(2[0-4]|1[0-9]|[1-9])?[0-9])' AS ipv4,
           regexp_replace(regexp_replace(ip_address, ':' || ipv4 || '$', ':0:0'), '[0-9a-fA-F]{1,4}', '0', 'g') AS shape,
           regexp_full_match(ip_address, ipv4) OR shape = '0:0:0:0:0:0:0:0'
               OR (regexp_full_match(shape, '(0(:0)*)?::(0(:0)*)?') AND length(replace(shape, ':', '')) < 8) AS plain,
           CASE WHEN NOT plain OR NOT regexp_full_match(campaign_id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
                THEN 'bad_type' WHEN has_null THEN 'null_value' WHEN too_long THEN 'too_long' END AS broken,
           unique_key IS NOT NULL
               AND row_number() OVER (PARTITION BY table_name, unique_key, broken ORDER BY id, campaign_id) > 1 AS repeats
    FROM given
)
SELECT table_name, coalesce(id::VARCHAR, campaign_id) AS row_key,
       CASE WHEN broken IS NOT NULL THEN broken
            WHEN user_id IS NOT NULL AND (
                user_id NOT IN (SELECT id FROM ruled WHERE table_name = 'app_users' AND broken IS NULL AND NOT repeats)
                OR campaign_id IS NOT NULL AND lower(campaign_id) NOT IN (
                    SELECT unique_key FROM ruled WHERE table_name = 'notification_campaigns' AND broken IS NULL)
            ) THEN 'unknown_reference'
            WHEN repeats THEN 'duplicate' ELSE 'loaded' END AS outcome
FROM ruled
