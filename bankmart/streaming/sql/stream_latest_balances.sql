SELECT account_id,
       transaction_id AS last_transaction_id,
       transaction_at AS last_transaction_at,
       balance_after AS current_balance,
       min(balance_after) OVER (PARTITION BY account_id) AS lowest_balance
FROM sound_transactions
WHERE status = 'SUCCESS'
  AND account_id IS NOT NULL AND transaction_at IS NOT NULL AND balance_after IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id
                           ORDER BY (transaction_at, transaction_id, balance_after) DESC) = 1
