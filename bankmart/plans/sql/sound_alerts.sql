-- Every staged alert that has an id and converts; version 1 is the one that a load keeps.
SELECT transaction_id, transaction_code,
       coalesce(lower(s.is_fraud) = 'true', false) AS is_fraud,
       fraud_type,
       TRY_CAST(s.fraud_score AS DECIMAL(5, 4)) AS fraud_score,
       if(TRY_CAST(s.fraud_score AS DECIMAL(38, 30)) >= 0.90, 'HIGH',
          if(TRY_CAST(s.fraud_score AS DECIMAL(38, 30)) >= 0.75, 'MEDIUM', 'LOW')) AS fraud_level,
       TRY_CAST(trim(s.flagged_at) AS TIMESTAMP) AS flagged_at,
       row_number() OVER (PARTITION BY transaction_id ORDER BY s) AS version
FROM stg_frauds s
WHERE transaction_id IS NOT NULL
  AND (s.fraud_score IS NULL
       OR s.fraud_score SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+) *'
          AND TRY_CAST(s.fraud_score AS DECIMAL(5, 4)) IS NOT NULL)
  AND (s.flagged_at IS NULL
       OR s.flagged_at SIMILAR TO ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})? *'
          AND TRY_CAST(trim(s.flagged_at) AS TIMESTAMP) IS NOT NULL)
