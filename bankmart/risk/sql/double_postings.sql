WITH marked AS (
    SELECT *,
           coalesce(transaction_at > lag(transaction_at) OVER alike + INTERVAL 120 SECONDS, true)
               AS starts_chain
    FROM fact_transactions
    WHERE status = 'SUCCESS' AND account_id IS NOT NULL AND channel_id IS NOT NULL
      AND transaction_type IS NOT NULL AND amount IS NOT NULL AND transaction_at IS NOT NULL
    WINDOW alike AS (PARTITION BY account_id, channel_id, transaction_type, amount
                     ORDER BY transaction_at, transaction_id)
), chained AS (
    SELECT *,
           last_value(if(starts_chain, transaction_id, NULL) IGNORE NULLS)
               OVER (PARTITION BY account_id, channel_id, transaction_type, amount
                     ORDER BY transaction_at, transaction_id) AS original_transaction_id
    FROM marked
)
SELECT transaction_id, original_transaction_id, account_id, amount,
       row_number() OVER (PARTITION BY original_transaction_id
                          ORDER BY transaction_at, transaction_id) AS repeat_no
FROM chained
WHERE NOT starts_chain
