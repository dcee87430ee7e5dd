WITH main AS (
    SELECT customer_id, CAST(year(transaction_date) AS INTEGER) AS year, channel_id, is_digital
    FROM fact_transactions
    JOIN dim_channels USING (channel_id)
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY customer_id, year, channel_id, is_digital
    QUALIFY rank() OVER (PARTITION BY customer_id, year ORDER BY count(*) DESC, channel_id) = 1
)
SELECT b.year, a.channel_id AS from_channel_id, b.channel_id AS to_channel_id,
       count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY b.year, a.channel_id) AS from_share,
       b.is_digital AND NOT a.is_digital AS went_digital
FROM main a
JOIN main b ON b.customer_id = a.customer_id AND b.year = a.year + 1
GROUP BY b.year, a.channel_id, b.channel_id, a.is_digital, b.is_digital
