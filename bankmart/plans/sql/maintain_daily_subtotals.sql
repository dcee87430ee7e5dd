WITH merged AS (
    SELECT *
    FROM sound_transactions
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY coalesce(transaction_date >= DATE '2025-12-01', false) DESC, version) = 1
)
SELECT transaction_date, transaction_date_id, branch_id, channel_id,
       count(*) AS volume, CAST(sum(amount) AS DECIMAL(28, 2)) AS amount
FROM merged
GROUP BY ALL
