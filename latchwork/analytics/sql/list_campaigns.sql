-- All funnels with their place in the list.
SELECT *, row_number() OVER (ORDER BY created_at DESC NULLS FIRST, campaign_id) AS list_position
FROM {{campaign_effectiveness}}
