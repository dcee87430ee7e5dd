WITH events AS (
    SELECT channel_id, CAST(transaction_at AS DATE) AS event_date, transaction_id, status
    FROM fact_transactions
    SEMI JOIN dim_channels USING (channel_id)
    WHERE transaction_at IS NOT NULL
), days AS (
    SELECT channel_id,
           CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE)
               AS event_date
    FROM events
    GROUP BY channel_id
), counts AS (
    SELECT channel_id, event_date,
           count(transaction_id) AS transaction_volume,
           count(*) FILTER (status = 'FAILED') AS failed_count
    FROM days
    LEFT JOIN events USING (channel_id, event_date)
    GROUP BY ALL
)
SELECT *,
       failed_count / nullif(transaction_volume, 0) AS failure_rate,
       sum(failed_count) OVER weeks / nullif(sum(transaction_volume) OVER weeks, 0) AS baseline_rate
FROM counts
WINDOW weeks AS (PARTITION BY channel_id ORDER BY event_date
                 ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
