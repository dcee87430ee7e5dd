WITH labelled AS (
    SELECT CAST(year(transaction_date) AS INTEGER) AS year, region, segment, channel_category,
           customer_id, amount
    FROM fact_transactions
    LEFT JOIN dim_branches USING (branch_id)
    LEFT JOIN dim_customers USING (customer_id)
    LEFT JOIN dim_channels USING (channel_id)
)
SELECT CAST(grouping(year, region, segment, channel_category) AS INTEGER) AS grouping_level,
       year, region, segment, channel_category,
       count(*) AS transaction_volume,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_value,
       count(DISTINCT customer_id) AS customers
FROM labelled
GROUP BY CUBE (year, region, segment, channel_category)
HAVING count(*) > 0
