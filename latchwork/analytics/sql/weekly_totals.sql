-- Sums per week over the last eight weeks, with rates in hundredths of a percent.
SELECT date_trunc('week', created_at)::TIMESTAMP AS week_start, count(*) AS campaigns, sum(total_sent)::BIGINT AS sent,
       sum(total_clicks)::BIGINT AS clicks, sum(unique_clickers)::BIGINT AS clickers,
       sum(total_battery_checks)::BIGINT AS checks, sum((100 * click_through_rate)::BIGINT) AS click_points,
       sum((100 * conversion_rate)::BIGINT) AS conversion_points
FROM {{trailing_weeks}}
GROUP BY 1
