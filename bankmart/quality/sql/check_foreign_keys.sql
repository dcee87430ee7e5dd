WITH orphans(child_table, child_column, missing_key) AS (
    SELECT 'fact_transactions', 'transaction_date_id', transaction_date_id
    FROM fact_transactions ANTI JOIN dim_dates ON date_id = transaction_date_id
    UNION ALL SELECT 'fact_transactions', 'account_id', account_id
    FROM fact_transactions ANTI JOIN dim_accounts USING (account_id)
    UNION ALL SELECT 'fact_transactions', 'customer_id', customer_id
    FROM fact_transactions ANTI JOIN dim_customers USING (customer_id)
    UNION ALL SELECT 'fact_transactions', 'branch_id', branch_id
    FROM fact_transactions ANTI JOIN dim_branches USING (branch_id)
    UNION ALL SELECT 'fact_transactions', 'channel_id', channel_id
    FROM fact_transactions ANTI JOIN dim_channels USING (channel_id)
    UNION ALL SELECT 'dim_accounts', 'customer_id', customer_id
    FROM dim_accounts ANTI JOIN dim_customers USING (customer_id)
    UNION ALL SELECT 'dim_accounts', 'branch_id', branch_id
    FROM dim_accounts ANTI JOIN dim_branches USING (branch_id)
)
SELECT child_table, child_column, missing_key, count(*) AS child_rows
FROM orphans
WHERE missing_key IS NOT NULL
GROUP BY ALL
