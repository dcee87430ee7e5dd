WITH listed AS (
    SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL
    EXCEPT SELECT customer_id FROM stg_customers_next
), owned AS (
    SELECT account_id FROM dim_accounts SEMI JOIN listed USING (customer_id)
), stored(target_table, customer_id, account_id, amount) AS (
    SELECT 'dim_customers', customer_id, NULL, NULL FROM dim_customers
    UNION ALL SELECT 'dim_accounts', customer_id, account_id, NULL FROM dim_accounts
    UNION ALL SELECT 'fact_transactions', customer_id, account_id, amount FROM fact_transactions
), marked AS (
    SELECT *, (customer_id IN (FROM listed)) IS TRUE AS is_listed,
           (account_id IN (FROM owned)) IS TRUE AS is_owned
    FROM stored
), judged AS (
    SELECT *, true AS is_row,
           is_listed AND target_table != 'fact_transactions' AS is_removed,
           NOT is_removed AND (is_listed OR is_owned) AS is_changed
    FROM marked
)
SELECT target_table, count(is_row) AS rows_before,
       count(*) FILTER (is_removed) AS rows_removed,
       count(*) FILTER (is_changed) AS rows_changed,
       count(*) FILTER (NOT is_removed) AS rows_after,
       count(DISTINCT customer_id) FILTER (NOT is_listed) AS customers_after,
       sum(amount)::DECIMAL(28, 2) AS total_amount
FROM unnest(['dim_customers', 'dim_accounts', 'fact_transactions']) names(target_table)
LEFT JOIN judged USING (target_table)
GROUP BY target_table
