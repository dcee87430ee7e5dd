SELECT * EXCLUDE (version), TIMESTAMP '2026-01-01 01:00:00' AS etl_loaded_at
FROM sound_transactions
WHERE version = 1
