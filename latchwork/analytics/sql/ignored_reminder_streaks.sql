-- Runs of ignored reminders. Those of one run have the same number of checked reminders after them.
WITH marked AS (
    SELECT *, count(*) FILTER (checked) OVER (PARTITION BY user_id, lock_id ORDER BY reminder_no DESC) AS run
    FROM {{reminders}}
), runs AS (
    SELECT user_id, lock_id, run, count(*) AS size, count(*) FILTER (NOT checked) AS ignored, min(reminded_at) AS since
    FROM marked GROUP BY ALL
)
SELECT user_id, lock_id, sum(size)::BIGINT AS reminders, max(ignored) AS longest_streak,
       coalesce(max(ignored) FILTER (run = 0), 0) AS current_streak, max(since) FILTER (run = 0) AS ignored_since
FROM runs
GROUP BY user_id, lock_id
