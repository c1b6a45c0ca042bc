-- Each campaign's locks against those of the campaigns before it.
WITH runs AS (
    SELECT campaign_id, row_number() OVER in_order AS run, lag(campaign_id) OVER in_order AS previous_campaign_id
    FROM notification_campaigns SEMI JOIN notification_logs USING (campaign_id)
    WHERE created_at IS NOT NULL
    WINDOW in_order AS (ORDER BY created_at, campaign_id)
), members AS (
    SELECT DISTINCT run, lock_id FROM runs JOIN notification_logs USING (campaign_id)
), compared AS (
    SELECT run, EXISTS (FROM members o WHERE o.lock_id = m.lock_id AND o.run = m.run - 1) AS in_previous,
           EXISTS (FROM members o WHERE o.lock_id = m.lock_id AND o.run < m.run) AS in_earlier,
           EXISTS (FROM members o WHERE o.lock_id = m.lock_id AND o.run = m.run + 1) AS in_next
    FROM members m
)
SELECT campaign_id, previous_campaign_id, count(*) AS reminded_locks, count(*) FILTER (in_previous) AS carried_over,
       count(*) FILTER (in_earlier AND NOT in_previous) AS relapsed, count(*) FILTER (NOT in_earlier) AS first_time,
       lag(count(*) FILTER (NOT in_next), 1, 0) OVER (ORDER BY run) AS dropped
FROM runs JOIN compared USING (run)
GROUP BY run, campaign_id, previous_campaign_id
