SELECT year, month_name, is_digital,
       count(*) AS transaction_volume,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS transaction_value
FROM fact_transactions
JOIN dim_dates ON date_id = transaction_date_id
JOIN dim_channels USING (channel_id)
GROUP BY ALL
