SELECT merchant_id,
       CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
       count(*) AS transaction_count,
       CAST(sum(transaction_amount) AS DECIMAL(28, 2)) AS total_amount
FROM upsert_trx_sample
GROUP BY ALL
