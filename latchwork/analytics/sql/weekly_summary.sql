-- Weekly volumes with unrounded mean rates.
SELECT week_start, campaigns AS total_campaigns, sent AS total_notifications_sent, clicks AS total_clicks,
       clickers AS total_unique_clickers, checks AS total_battery_checks,
       click_points / (100 * campaigns) AS avg_click_through_rate,
       conversion_points / (100 * campaigns) AS avg_conversion_rate
FROM {{weekly_totals}}
