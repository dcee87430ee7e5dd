SELECT customer_id, full_name, segment,
       count(*) AS transaction_frequency,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_transaction_value,
       row_number() OVER (ORDER BY sum(amount) DESC NULLS FIRST, customer_id) AS sort_position
FROM fact_transactions
JOIN dim_customers USING (customer_id)
GROUP BY customer_id, full_name, segment
