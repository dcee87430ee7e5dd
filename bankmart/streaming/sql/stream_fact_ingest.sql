SELECT * EXCLUDE (etl_loaded_at) FROM fact_transactions
