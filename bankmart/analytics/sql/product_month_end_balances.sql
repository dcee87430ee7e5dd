WITH standing AS (
    SELECT account_id, transaction_at, transaction_id, balance_after,
           CAST(unnest(generate_series(date_trunc('month', transaction_at),
                                       TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS DATE)
               AS month_start
    FROM fact_transactions
    WHERE status = 'SUCCESS' AND balance_after IS NOT NULL
), closings AS (
    SELECT account_id, month_start,
           arg_max(balance_after, (transaction_at, transaction_id)) AS balance
    FROM standing
    GROUP BY ALL
)
SELECT product_name, currency, month_start,
       count(*) AS accounts,
       count(*) FILTER (balance < 0) AS overdrawn_accounts,
       CAST(sum(balance) AS DECIMAL(28, 2)) AS total_balance
FROM closings
JOIN dim_accounts USING (account_id)
GROUP BY ALL
