SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, currency, account_type,
       CAST(sum(if(is_outflow, 0, amount)) AS DECIMAL(28, 2)) AS money_in,
       CAST(sum(if(is_outflow, amount, 0)) AS DECIMAL(28, 2)) AS money_out,
       CAST(sum(signed_amount) AS DECIMAL(28, 2)) AS net_flow
FROM signed_facts f
JOIN dim_accounts USING (account_id)
WHERE f.status = 'SUCCESS' AND transaction_date IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
