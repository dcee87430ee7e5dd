-- Successful facts with an account, a time, an amount and both balances.
SELECT *
FROM signed_facts
WHERE status = 'SUCCESS' AND account_id IS NOT NULL AND transaction_at IS NOT NULL
  AND amount IS NOT NULL AND balance_before IS NOT NULL AND balance_after IS NOT NULL
