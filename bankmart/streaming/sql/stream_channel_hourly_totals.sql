WITH events AS (
    SELECT DISTINCT transaction_id, channel_id, status, transaction_at, amount
    FROM sound_transactions
    WHERE transaction_at IS NOT NULL
)
SELECT date_trunc('hour', transaction_at) AS hour_start, channel_id, channel_name,
       count(*) AS event_count,
       count(*) FILTER (status = 'FAILED') AS failed_count,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_value
FROM events
LEFT JOIN dim_channels USING (channel_id)
GROUP BY ALL
