-- The facts with their direction.
SELECT *,
       coalesce(transaction_type IN ('DEBIT', 'TRANSFER_OUT', 'TARIK_TUNAI', 'PEMBAYARAN'), false)
           AS is_outflow,
       if(is_outflow, -amount, amount) AS signed_amount
FROM fact_transactions
