-- The fields of each audience member's payload.
SELECT lock_id, user_id, fcm_id AS token, 'Battery Check Reminder' AS title,
       'Your lock hasn''t been checked in 30 days. Please check your battery level.' AS body,
       'battery_reminder' AS data_type, lock_id::VARCHAR AS data_lock_id,
       '00000000-0000-4000-8000-000000000001' AS campaign_id,
       'https://track.example.test/track-click/' || campaign_id || '/' || user_id AS click_tracking_url,
       'high' AS priority, 'battery_alert' AS icon, '#FF6B35' AS color, 1 AS badge, 'default' AS sound
FROM {{audience}}
