SELECT transaction_id, account_id, amount,
       CAST(count(*) OVER history AS INTEGER) AS history_count,
       avg(amount) OVER history AS history_mean,
       amount / history_mean AS times_mean
FROM fact_transactions
WHERE status = 'SUCCESS' AND amount > 0 AND account_id IS NOT NULL AND transaction_at IS NOT NULL
WINDOW history AS (PARTITION BY account_id ORDER BY transaction_at, transaction_id
                   ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY history_count >= 5
    AND CAST(amount AS DECIMAL(28, 2)) * history_count > 10 * sum(amount) OVER history
