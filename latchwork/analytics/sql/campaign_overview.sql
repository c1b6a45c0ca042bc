-- All-time totals and pooled rates.
SELECT campaigns AS total_campaigns, sent AS total_sent, clicks AS total_clicks, checks AS total_battery_checks,
       if(sent > 0, (20000 * clicks + sent) // (2 * sent), 0) / 100 AS overall_ctr,
       if(sent > 0, (20000 * checks + sent) // (2 * sent), 0) / 100 AS overall_conversion_rate
FROM (
    SELECT count(*) AS campaigns, coalesce(sum(total_sent), 0)::BIGINT AS sent,
           coalesce(sum(total_clicks), 0)::BIGINT AS clicks, coalesce(sum(total_battery_checks), 0)::BIGINT AS checks
    FROM {{campaign_effectiveness}}
)
