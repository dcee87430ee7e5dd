-- Every staged row's key, and its content without the sender's or receiver's bookkeeping.
SELECT 'stg_branches' AS source_table, CAST(branch_id AS VARCHAR) AS key_value,
       CAST(s AS VARCHAR) AS content
FROM stg_branches s
UNION ALL SELECT 'stg_channels', channel_id, CAST(s AS VARCHAR) FROM stg_channels s
UNION ALL SELECT 'stg_dates', full_date, CAST(s AS VARCHAR) FROM stg_dates s
UNION ALL SELECT 'stg_customers', customer_id, CAST(s AS VARCHAR) FROM stg_customers s
UNION ALL SELECT 'stg_accounts', account_id, CAST(s AS VARCHAR) FROM stg_accounts s
UNION ALL SELECT 'stg_transactions', transaction_id, CAST(s AS VARCHAR) FROM stg_transactions s
UNION ALL SELECT 'stg_frauds', transaction_id, CAST(s AS VARCHAR) FROM stg_frauds s
UNION ALL SELECT 'churn_staging', customer_id, CAST(s AS VARCHAR)
          FROM (SELECT * EXCLUDE (row_number) FROM churn_staging) s
UNION ALL SELECT 'trx_raw', transaction_id, CAST(s AS VARCHAR)
          FROM (SELECT * EXCLUDE (line_no, file_date) FROM trx_raw) s
