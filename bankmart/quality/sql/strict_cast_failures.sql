WITH checked(source_table, column_name, raw_value) AS (
    SELECT 'stg_branches', 'open_date', open_date FROM stg_branches WHERE branch_id IS NOT NULL
    UNION ALL SELECT 'stg_dates', 'full_date', full_date FROM stg_dates
    UNION ALL SELECT 'stg_customers', name, value
              FROM stg_customers UNPIVOT (value FOR name IN (birth_date, registration_date))
              WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'stg_accounts', name, value
              FROM stg_accounts UNPIVOT (value FOR name IN (open_date, close_date))
              WHERE account_id IS NOT NULL
    UNION ALL SELECT 'stg_transactions', name, value
              FROM stg_transactions UNPIVOT (value FOR name IN (
                  transaction_date, transaction_at, amount, balance_before, balance_after))
              WHERE transaction_id IS NOT NULL
    UNION ALL SELECT 'stg_frauds', name, value
              FROM stg_frauds UNPIVOT (value FOR name IN (fraud_score, flagged_at))
              WHERE transaction_id IS NOT NULL
)
SELECT source_table, column_name, raw_value, count(*) AS occurrences
FROM checked
WHERE raw_value IS NOT NULL
  AND NOT CASE
      WHEN column_name LIKE '%date'
          THEN raw_value SIMILAR TO ' *\d{4}-\d\d?-\d\d? *'
               AND TRY_CAST(trim(raw_value) AS DATE) IS NOT NULL
      WHEN column_name IN ('transaction_at', 'flagged_at')
          THEN raw_value SIMILAR TO ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})? *'
               AND TRY_CAST(trim(raw_value) AS TIMESTAMP) IS NOT NULL
      WHEN raw_value NOT SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+) *' THEN false
      WHEN column_name = 'fraud_score' THEN TRY_CAST(raw_value AS DECIMAL(5, 4)) IS NOT NULL
      ELSE TRY_CAST(raw_value AS DECIMAL(18, 2)) IS NOT NULL
  END
GROUP BY ALL
