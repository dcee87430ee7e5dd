WITH holdings AS (
    SELECT customer_id, count(*) AS accounts, count(*) FILTER (status = 'ACTIVE') AS active
    FROM dim_accounts
    GROUP BY customer_id
), main_channels AS (
    SELECT customer_id, channel_id AS main_channel_id
    FROM fact_transactions
    WHERE channel_id IS NOT NULL
    GROUP BY customer_id, channel_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, channel_id) = 1
)
SELECT customer_id, segment, age,
       coalesce(accounts, 0) AS account_count,
       coalesce(active, 0) AS active_accounts,
       count(transaction_id) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_value,
       min(transaction_at) AS first_transaction_at,
       max(transaction_at) AS last_transaction_at,
       count(*) FILTER (is_digital) AS digital_count,
       main_channel_id,
       count(*) FILTER (is_fraud) AS fraud_count
FROM dim_customers
LEFT JOIN holdings USING (customer_id)
LEFT JOIN main_channels USING (customer_id)
LEFT JOIN fact_transactions USING (customer_id)
LEFT JOIN dim_channels USING (channel_id)
LEFT JOIN dim_frauds USING (transaction_id)
GROUP BY ALL
