SELECT 'stg_branches' AS source_table, 'dim_branches' AS target_table, count(*) AS row_count
FROM dim_branches
UNION ALL SELECT 'stg_channels', 'dim_channels', count(*) FROM dim_channels
UNION ALL SELECT 'stg_dates', 'dim_dates', count(*) FROM dim_dates
UNION ALL SELECT 'stg_customers', 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'stg_accounts', 'dim_accounts', count(*) FROM dim_accounts
UNION ALL SELECT 'stg_transactions', 'fact_transactions', count(*) FROM fact_transactions
UNION ALL SELECT 'stg_frauds', 'dim_frauds', count(*) FROM dim_frauds
UNION ALL SELECT 'churn_staging', 'churn_clean', count(*) FROM churn_clean
