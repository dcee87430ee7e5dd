SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, region, channel_name,
       count(*) AS transaction_volume,
       count(fraud_id) AS alert_count,
       count(*) FILTER (is_fraud) AS fraud_count,
       count(*) FILTER (is_fraud AND fraud_level = 'HIGH') AS high_count,
       CAST(coalesce(sum(amount) FILTER (is_fraud), 0) AS DECIMAL(28, 2)) AS fraud_value,
       count(*) FILTER (is_fraud) / count(*) AS fraud_rate
FROM fact_transactions
LEFT JOIN dim_frauds USING (transaction_id)
LEFT JOIN dim_branches USING (branch_id)
LEFT JOIN dim_channels USING (channel_id)
GROUP BY ALL
