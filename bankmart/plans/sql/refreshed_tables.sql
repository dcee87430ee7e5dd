-- What a refresh that enforces all constraints stages, rejects and publishes.
WITH accepted_accounts AS (
    SELECT *
    FROM dim_accounts
    WHERE account_id NOT IN (SELECT account_id FROM check_unique_account_no)
      AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM dim_customers))
      AND (branch_id IS NULL OR branch_id IN (SELECT branch_id FROM dim_branches))
), accepted_facts AS (
    SELECT *
    FROM fact_transactions
    WHERE (transaction_date_id IS NULL OR transaction_date_id IN (SELECT date_id FROM dim_dates))
      AND (account_id IS NULL OR account_id IN (SELECT account_id FROM accepted_accounts))
      AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM dim_customers))
      AND (branch_id IS NULL OR branch_id IN (SELECT branch_id FROM dim_branches))
      AND (channel_id IS NULL OR channel_id IN (SELECT channel_id FROM dim_channels))
), screened(target_table, accepted, total_amount) AS (
    SELECT 'dim_accounts', count(*), NULL FROM accepted_accounts
    UNION ALL
    SELECT 'fact_transactions', count(*), CAST(sum(amount) AS DECIMAL(28, 2)) FROM accepted_facts
)
SELECT target_table,
       rows_extracted AS rows_staged,
       coalesce(row_count - accepted, 0) AS rows_rejected,
       coalesce(accepted, row_count) AS rows_published,
       total_amount
FROM loaded_row_counts
JOIN load_metrics USING (source_table)
LEFT JOIN screened USING (target_table)
WHERE target_table != 'churn_clean'
