SELECT channel_name, channel_category,
       count(*) AS transaction_volume,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS transaction_value,
       row_number() OVER (ORDER BY count(*) DESC, channel_name, channel_category) AS sort_position
FROM fact_transactions
JOIN dim_channels USING (channel_id)
GROUP BY channel_name, channel_category
