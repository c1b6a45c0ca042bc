-- The funnels of two given campaigns.
SELECT * FROM {{campaign_effectiveness}}
WHERE campaign_id IN ('beb04be8-8e16-4385-a9f2-0fbeac1edebd', '00000000-0000-4000-8000-00000000dead')
