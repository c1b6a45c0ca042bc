-- Well-formed click requests of known campaigns and users.
SELECT request_id, campaign_id, user_id, received_at AS clicked_at, ip_address, user_agent
FROM {{parse_clicks}} SEMI JOIN notification_campaigns USING (campaign_id) SEMI JOIN app_users USING (user_id)
