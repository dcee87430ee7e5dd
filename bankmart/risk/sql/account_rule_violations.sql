WITH booked AS (
    SELECT f.*, open_date, close_date, a.customer_id AS owner_id
    FROM fact_transactions f
    JOIN dim_accounts a USING (account_id)
    WHERE f.status = 'SUCCESS'
)
SELECT transaction_id, 'BEFORE_OPENING' AS violation, account_id, amount,
       CAST(open_date - transaction_date AS INTEGER) AS days_outside
FROM booked WHERE transaction_date < open_date
UNION ALL
SELECT transaction_id, 'AFTER_CLOSING', account_id, amount,
       CAST(transaction_date - close_date AS INTEGER)
FROM booked WHERE transaction_date > close_date
UNION ALL
SELECT transaction_id, 'WRONG_OWNER', account_id, amount, NULL
FROM booked WHERE customer_id != owner_id
