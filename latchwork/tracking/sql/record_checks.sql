-- The check table after loading the requests.
SELECT * FROM battery_check_actions
UNION ALL
SELECT * EXCLUDE (request_id, outcome) FROM {{track_battery_checks}} WHERE outcome = 'recorded'
