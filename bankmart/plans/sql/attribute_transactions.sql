SELECT transaction_id, account_id, a.customer_id, a.branch_id, transaction_date, amount,
       a.customer_id IS DISTINCT FROM f.customer_id OR a.branch_id IS DISTINCT FROM f.branch_id
           AS reattributed
FROM fact_transactions f
JOIN dim_accounts a USING (account_id)
WHERE a.status = 'ACTIVE'
