SELECT transaction_id, account_id, transaction_at,
       row_number() OVER ledger AS entry_no,
       signed_amount,
       CAST(sum(signed_amount) OVER ledger AS DECIMAL(28, 2)) AS running_net
FROM signed_facts
WHERE status = 'SUCCESS'
  AND account_id IS NOT NULL AND transaction_at IS NOT NULL AND amount IS NOT NULL
WINDOW ledger AS (PARTITION BY account_id ORDER BY transaction_at, transaction_id)
