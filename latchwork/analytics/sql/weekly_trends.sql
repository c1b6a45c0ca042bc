-- Weekly volumes with rounded mean rates and pooled rates.
SELECT week_start, campaigns AS campaigns_count, sent AS total_sent, clicks AS total_clicks, checks AS total_actions,
       (2 * click_points + campaigns) // (2 * campaigns) / 100 AS avg_ctr,
       (2 * conversion_points + campaigns) // (2 * campaigns) / 100 AS avg_conversion_rate,
       if(sent > 0, (20000 * clicks + sent) // (2 * sent), 0) / 100 AS overall_ctr,
       if(sent > 0, (20000 * checks + sent) // (2 * sent), 0) / 100 AS overall_conversion_rate
FROM {{weekly_totals}}
