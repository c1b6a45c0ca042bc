-- Events per campaign and hour.
SELECT campaign_id, date_trunc('hour', happened_at) AS hour_start, count(*) FILTER (kind = 'send') AS send_count,
       count(*) FILTER (kind = 'click') AS click_count, count(*) FILTER (kind = 'check') AS check_count
FROM {{dated_events}}
GROUP BY 1, 2
