SELECT region,
       count(*) AS transaction_volume,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_value,
       row_number() OVER (ORDER BY sum(amount) DESC NULLS FIRST, region) AS sort_position
FROM fact_transactions
JOIN dim_branches USING (branch_id)
GROUP BY region
