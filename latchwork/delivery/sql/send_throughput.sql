-- Each campaign's busiest minute, longest gap and sends after 900 seconds.
WITH sends AS (
    SELECT campaign_id, sent_at,
           count(*) OVER (in_order RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS in_minute,
           epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER in_order AS gap,
           epoch_us(sent_at) - min(epoch_us(sent_at)) OVER in_order AS since_start
    FROM notification_logs
    WHERE campaign_id IS NOT NULL AND sent_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY campaign_id ORDER BY epoch_us(sent_at))
)
SELECT campaign_id, count(*) AS send_count, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       max(in_minute) AS peak_per_minute, max(gap) // 1000 AS longest_gap_ms,
       count(*) FILTER (since_start > 900000000) AS overrun_count
FROM sends
GROUP BY campaign_id
