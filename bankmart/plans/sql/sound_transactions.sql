-- Every staged transaction that has an id and converts; version 1 is the one that a load keeps.
SELECT transaction_id, transaction_code, account_id, customer_id, branch_id, channel_id,
       CAST(strftime(TRY_CAST(trim(s.transaction_date) AS DATE), '%Y%m%d') AS INTEGER)
           AS transaction_date_id,
       TRY_CAST(trim(s.transaction_date) AS DATE) AS transaction_date,
       TRY_CAST(trim(s.transaction_at) AS TIMESTAMP) AS transaction_at,
       transaction_type,
       TRY_CAST(s.amount AS DECIMAL(18, 2)) AS amount,
       TRY_CAST(s.balance_before AS DECIMAL(18, 2)) AS balance_before,
       TRY_CAST(s.balance_after AS DECIMAL(18, 2)) AS balance_after,
       status, reference_no,
       row_number() OVER (PARTITION BY transaction_id ORDER BY s) AS version
FROM stg_transactions s
WHERE transaction_id IS NOT NULL
  AND (s.transaction_date IS NULL
       OR s.transaction_date SIMILAR TO ' *\d{4}-\d\d?-\d\d? *'
          AND TRY_CAST(trim(s.transaction_date) AS DATE) IS NOT NULL)
  AND (s.transaction_at IS NULL
       OR s.transaction_at SIMILAR TO ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})? *'
          AND TRY_CAST(trim(s.transaction_at) AS TIMESTAMP) IS NOT NULL)
  AND (s.amount IS NULL
       OR s.amount SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+) *'
          AND TRY_CAST(s.amount AS DECIMAL(18, 2)) IS NOT NULL)
  AND (s.balance_before IS NULL
       OR s.balance_before SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+) *'
          AND TRY_CAST(s.balance_before AS DECIMAL(18, 2)) IS NOT NULL)
  AND (s.balance_after IS NULL
       OR s.balance_after SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+) *'
          AND TRY_CAST(s.balance_after AS DECIMAL(18, 2)) IS NOT NULL)
