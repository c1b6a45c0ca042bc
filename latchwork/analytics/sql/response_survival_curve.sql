-- The Kaplan-Meier curve of answers by day.
WITH days AS (
    SELECT ((epoch_us(least(answered_at, TIMESTAMP '2024-03-06')) - epoch_us(reminded_at)) // 86400000000)::INTEGER AS day_no,
           count(*) AS ended, count(*) FILTER (answered_at < TIMESTAMP '2024-03-06') AS answered
    FROM {{reminders}}
    WHERE reminded_at < TIMESTAMP '2024-03-06'
    GROUP BY 1
)
SELECT day_no, at_risk, answered, ended - answered AS censored,
       1 - product(1 - answered / at_risk) OVER (ORDER BY day_no) AS answered_share
FROM (SELECT *, (sum(ended) OVER (ORDER BY day_no DESC))::BIGINT AS at_risk FROM days)
