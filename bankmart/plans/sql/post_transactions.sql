SELECT transaction_id,
       printf('TRX%010d', transaction_id) AS transaction_code,
       'REF' || strftime(transaction_date, '%Y%m%d') || printf('%08d', transaction_id)
           AS reference_no,
       amount,
       balance_before,
       CAST(CAST(balance_before AS DECIMAL(19, 2)) + signed_amount AS DECIMAL(19, 2))
           AS balance_after
FROM signed_facts
