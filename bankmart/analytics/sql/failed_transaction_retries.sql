SELECT f.transaction_id, f.account_id, f.channel_id, f.amount,
       s.transaction_id IS NOT NULL AS recovered,
       s.transaction_id AS retry_transaction_id,
       s.channel_id AS retry_channel_id,
       (epoch_us(s.transaction_at) - epoch_us(f.transaction_at)) / 1e6 AS wait_seconds
FROM fact_transactions f
LEFT JOIN fact_transactions s
       ON s.status = 'SUCCESS' AND s.account_id = f.account_id
      AND s.transaction_type = f.transaction_type AND s.amount = f.amount
      AND s.transaction_at > f.transaction_at
      AND s.transaction_at <= f.transaction_at + INTERVAL 600 SECONDS
WHERE f.status = 'FAILED'
QUALIFY row_number() OVER (PARTITION BY f.transaction_id
                           ORDER BY s.transaction_at, s.transaction_id) = 1
