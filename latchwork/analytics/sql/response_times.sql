-- The stored lags of each campaign, ranked by their mean.
WITH lags AS (SELECT campaign_id, days_after_notification AS days FROM battery_check_actions)
SELECT campaign_id, sum(days) / nullif(count(days), 0) AS avg_response_days, min(days) AS min_response_days,
       max(days) AS max_response_days, count(*) AS total_responses, count(*) FILTER (days < 2) AS same_day_responses,
       count(*) FILTER (days < 8) AS week_responses,
       row_number() OVER (ORDER BY avg_response_days NULLS LAST, campaign_id NULLS LAST) AS speed_rank
FROM lags
GROUP BY campaign_id
