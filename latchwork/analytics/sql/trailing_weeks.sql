-- The funnels of the last eight weeks.
SELECT * FROM {{campaign_effectiveness}} WHERE created_at >= TIMESTAMP '2024-01-10'
