SELECT * EXCLUDE (fraud_id, is_fraud, etl_loaded_at),
       row_number() OVER (ORDER BY fraud_score DESC NULLS FIRST, transaction_id) AS sort_position
FROM dim_frauds
WHERE is_fraud
