SELECT row_number() OVER (ORDER BY transaction_id) AS fraud_id,
       * EXCLUDE (version),
       TIMESTAMP '2026-01-01 01:00:00' AS etl_loaded_at
FROM sound_alerts
WHERE version = 1
