SELECT product_name, account_type,
       count(*) AS transaction_volume,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_transaction_value,
       avg(balance_after) AS average_balance,
       row_number() OVER (ORDER BY sum(amount) DESC NULLS FIRST, product_name) AS sort_position
FROM fact_transactions
JOIN dim_accounts USING (account_id)
GROUP BY product_name, account_type
