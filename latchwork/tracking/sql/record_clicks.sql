-- The click table after loading the requests.
SELECT * FROM notification_clicks
UNION ALL
SELECT * EXCLUDE (request_id, outcome) FROM {{track_clicks}} WHERE outcome = 'recorded'
