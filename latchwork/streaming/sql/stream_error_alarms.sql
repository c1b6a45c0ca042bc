-- Five-minute periods with a failed attempt.
WITH counts AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, sent_at) AS period_start, success, coalesce(error_code, 'unknown') AS error,
           count(DISTINCT receipt_id) AS n
    FROM push_receipts WHERE sent_at IS NOT NULL GROUP BY ALL
)
SELECT period_start, sum(n)::BIGINT AS attempts, (sum(n) FILTER (NOT success))::BIGINT AS failures,
       first(error ORDER BY success, n DESC, error) AS top_error
FROM counts
GROUP BY period_start
HAVING NOT bool_and(success)
