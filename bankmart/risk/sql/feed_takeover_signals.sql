SELECT transaction_id, account_id, transaction_date,
       device_id IS NOT NULL AND row_number() OVER account > 1 AND row_number() OVER device = 1
           AS new_device,
       coalesce(transaction_date <= lag(transaction_date) OVER account + INTERVAL 3600 SECONDS
                AND location != lag(location) OVER account, false) AS location_jump,
       coalesce(login_attempts >= 3, false) AS many_logins,
       CAST(new_device AS INTEGER) + CAST(location_jump AS INTEGER) + CAST(many_logins AS INTEGER)
           AS signal_count
FROM trx_sample
WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
WINDOW account AS (PARTITION BY account_id ORDER BY transaction_date, transaction_id),
       device AS (PARTITION BY account_id, device_id ORDER BY transaction_date, transaction_id)
QUALIFY signal_count > 0
