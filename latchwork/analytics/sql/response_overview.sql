-- The mean of the campaigns' mean lags, and pooled shares.
SELECT round(mean::DECIMAL(24, 12), 2)::DOUBLE AS avg_response_days, n AS total_responses, fast AS same_day_responses,
       (20000 * fast + n) // nullif(2 * n, 0) / 100 AS same_day_pct, timely AS week_responses,
       (20000 * timely + n) // nullif(2 * n, 0) / 100 AS week_pct
FROM (
    SELECT avg(avg_response_days) AS mean, coalesce(sum(total_responses), 0)::BIGINT AS n,
           coalesce(sum(same_day_responses), 0)::BIGINT AS fast, coalesce(sum(week_responses), 0)::BIGINT AS timely
    FROM {{response_times}}
)
