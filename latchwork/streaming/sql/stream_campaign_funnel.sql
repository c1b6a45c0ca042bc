-- The live funnel ends equal to the batch one.
SELECT * EXCLUDE (campaign_type, created_at, threshold_days, total_sent, total_failed) FROM {{campaign_effectiveness}}
