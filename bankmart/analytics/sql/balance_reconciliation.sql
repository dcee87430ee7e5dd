SELECT transaction_id, account_id,
       lag(transaction_id) OVER ledger AS previous_transaction_id,
       CAST(CAST(balance_after AS DECIMAL(20, 2)) - balance_before - signed_amount
            AS DECIMAL(20, 2)) AS posting_gap,
       CAST(CAST(balance_before AS DECIMAL(20, 2)) - lag(balance_after) OVER ledger
            AS DECIMAL(20, 2)) AS carry_gap
FROM settled_facts
WINDOW ledger AS (PARTITION BY account_id ORDER BY transaction_at, transaction_id)
QUALIFY posting_gap != 0 OR carry_gap != 0
