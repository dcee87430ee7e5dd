SELECT f.branch_id,
       CAST(year(transaction_date) AS INTEGER) AS year,
       CAST(row_number() OVER (branch_year ORDER BY sum(amount) DESC, customer_id) AS INTEGER)
           AS customer_rank,
       customer_id, segment,
       count(*) AS transaction_volume,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_value,
       sum(amount) / nullif(sum(sum(amount)) OVER branch_year, 0) AS value_share
FROM fact_transactions f
SEMI JOIN dim_branches USING (branch_id)
JOIN dim_customers USING (customer_id)
WHERE amount IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY f.branch_id, year(transaction_date), customer_id, segment
WINDOW branch_year AS (PARTITION BY f.branch_id, year(transaction_date))
QUALIFY customer_rank <= 10
