SELECT segment,
       count(DISTINCT customer_id) AS total_customer,
       count(transaction_id) AS transaction_volume,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS transaction_value,
       row_number() OVER (ORDER BY sum(amount) DESC NULLS FIRST, segment) AS sort_position
FROM dim_customers
LEFT JOIN fact_transactions USING (customer_id)
GROUP BY segment
