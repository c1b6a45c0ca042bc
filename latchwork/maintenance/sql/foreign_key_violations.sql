-- Rows whose user or campaign does not exist.
SELECT source AS child_table, row_id, 'user_id' AS key_column, user_id::VARCHAR AS missing_value
FROM {{history_entries}} ANTI JOIN app_users USING (user_id)
UNION ALL
SELECT source, row_id, 'campaign_id', campaign_id
FROM {{history_entries}} ANTI JOIN notification_campaigns USING (campaign_id)
WHERE campaign_id IS NOT NULL
