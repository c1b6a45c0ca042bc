-- Active users per month of sign-up and month of activity.
WITH cohorts AS (
    SELECT user_id, date_trunc('month', created_at)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM app_users WHERE created_at IS NOT NULL
)
SELECT cohort_month, date_trunc('month', happened_at)::DATE AS activity_month, cohort_size,
       count(DISTINCT user_id) FILTER (kind = 'send') AS reminded_users,
       count(DISTINCT user_id) FILTER (kind = 'click') AS clicking_users,
       count(DISTINCT user_id) FILTER (kind = 'check') AS checking_users
FROM {{dated_events}} JOIN cohorts USING (user_id)
GROUP BY 1, 2, 3
