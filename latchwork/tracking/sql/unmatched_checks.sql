-- Well-formed checks without an earlier send.
SELECT c.*,
       CASE WHEN EXISTS (FROM notification_logs l
                         WHERE l.campaign_id = c.campaign_id AND l.user_id = c.user_id AND l.lock_id = c.lock_id)
            THEN 'no_earlier_send'
            WHEN EXISTS (FROM notification_logs l WHERE l.campaign_id = c.campaign_id AND l.user_id = c.user_id)
            THEN 'other_lock'
            ELSE 'not_notified' END AS cause
FROM {{well_formed_checks}} c ANTI JOIN {{attribute_checks}} USING (request_id)
