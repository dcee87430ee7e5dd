SELECT transaction_id, account_id, transaction_at,
       count(*) OVER burst AS window_count,
       CAST(sum(amount) OVER burst AS DECIMAL(28, 2)) AS window_value
FROM signed_facts
WHERE is_outflow AND account_id IS NOT NULL AND transaction_at IS NOT NULL
WINDOW burst AS (PARTITION BY account_id ORDER BY transaction_at
                 RANGE BETWEEN INTERVAL 600 SECONDS PRECEDING AND CURRENT ROW)
QUALIFY window_count >= 5
