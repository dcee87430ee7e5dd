WITH cash AS (
    SELECT f.branch_id, currency, is_outflow, amount,
           CAST(date_trunc('month', transaction_at) AS DATE) AS month_start,
           sum(-signed_amount) OVER (PARTITION BY f.branch_id, currency, month_start
                                     ORDER BY CAST(transaction_at AS DATE)) AS shortfall
    FROM signed_facts f
    JOIN dim_accounts USING (account_id)
    WHERE f.status = 'SUCCESS' AND transaction_type IN ('SETOR_TUNAI', 'TARIK_TUNAI')
      AND f.branch_id IS NOT NULL AND transaction_at IS NOT NULL AND amount IS NOT NULL
)
SELECT branch_id, currency, month_start,
       CAST(sum(if(is_outflow, 0, amount)) AS DECIMAL(28, 2)) AS cash_in,
       CAST(sum(if(is_outflow, amount, 0)) AS DECIMAL(28, 2)) AS cash_out,
       CAST(greatest(max(shortfall), 0) AS DECIMAL(28, 2)) AS cash_needed
FROM cash
GROUP BY ALL
