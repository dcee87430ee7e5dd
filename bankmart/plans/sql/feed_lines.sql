-- Every feed line, converted leniently.
SELECT * REPLACE (
       if(transaction_amount SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+) *',
          TRY_CAST(transaction_amount AS DECIMAL(18, 2)), NULL) AS transaction_amount,
       if(account_balance SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+) *',
          TRY_CAST(account_balance AS DECIMAL(18, 2)), NULL) AS account_balance,
       if(transaction_date
            SIMILAR TO ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})? *',
          TRY_CAST(trim(transaction_date) AS TIMESTAMP), NULL) AS transaction_date,
       if(previous_transaction_date
              SIMILAR TO ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})? *',
          TRY_CAST(trim(previous_transaction_date) AS TIMESTAMP),
          NULL) AS previous_transaction_date,
       if(customer_age SIMILAR TO ' *[+-]?(\d+\.?0*|\.0+) *',
          TRY_CAST(customer_age AS SMALLINT), NULL) AS customer_age,
       if(transaction_duration SIMILAR TO ' *[+-]?(\d+\.?0*|\.0+) *',
          TRY_CAST(transaction_duration AS INTEGER), NULL) AS transaction_duration,
       if(login_attempts SIMILAR TO ' *[+-]?(\d+\.?0*|\.0+) *',
          TRY_CAST(login_attempts AS SMALLINT), NULL) AS login_attempts)
FROM trx_raw
