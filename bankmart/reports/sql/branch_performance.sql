SELECT branch_id, branch_name, region,
       count(*) AS transaction_volume,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_transaction_value,
       row_number() OVER (ORDER BY sum(amount) DESC NULLS FIRST, branch_id) AS sort_position
FROM fact_transactions
JOIN dim_branches USING (branch_id)
GROUP BY branch_id, branch_name, region
