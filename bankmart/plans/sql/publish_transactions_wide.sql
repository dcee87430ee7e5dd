SELECT f.transaction_id, transaction_date, transaction_type, f.status, amount,
       day_name, is_weekend, segment, credit_score_segment, product_name, account_type, currency,
       branch_name, region, channel_name, is_digital,
       coalesce(is_fraud, false) AS is_fraud, fraud_level
FROM fact_transactions f
LEFT JOIN dim_dates ON date_id = transaction_date_id
LEFT JOIN dim_customers c ON c.customer_id = f.customer_id
LEFT JOIN dim_accounts USING (account_id)
LEFT JOIN dim_branches b ON b.branch_id = f.branch_id
LEFT JOIN dim_channels USING (channel_id)
LEFT JOIN dim_frauds USING (transaction_id)
