WITH day_ends AS (
    SELECT account_id,
           CAST(transaction_at AS DATE) AS day,
           last(balance_after ORDER BY transaction_at, transaction_id) AS balance
    FROM fact_transactions
    WHERE status = 'SUCCESS' AND balance_after IS NOT NULL AND year(transaction_at) < 2026
    GROUP BY ALL
), days AS (
    SELECT account_id,
           if(interest_rate
                SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+) *', TRY_CAST(interest_rate AS DOUBLE), NULL)
               AS rate,
           DATE '2025-01-01' + CAST(unnest(range(365)) AS INTEGER) AS day
    FROM dim_accounts
)
SELECT account_id,
       CAST(count(*) AS INTEGER) AS balance_days,
       avg(balance) AS average_balance,
       min(balance) AS lowest_balance,
       sum(balance) * rate / 36500 AS interest
FROM days
ASOF JOIN day_ends USING (account_id, day)
GROUP BY account_id, rate
