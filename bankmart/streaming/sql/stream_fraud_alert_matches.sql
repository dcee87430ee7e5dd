WITH alerts AS (
    SELECT DISTINCT transaction_id, flagged_at
    FROM sound_alerts
    WHERE is_fraud AND flagged_at IS NOT NULL
), postings AS (
    SELECT DISTINCT transaction_id, account_id, transaction_at, amount FROM sound_transactions
)
SELECT a.transaction_id, flagged_at, account_id, transaction_at, amount,
       p.transaction_id IS NOT NULL AS matched
FROM alerts a
LEFT JOIN postings p
       ON p.transaction_id = a.transaction_id
      AND flagged_at BETWEEN transaction_at AND transaction_at + INTERVAL 168 HOURS
