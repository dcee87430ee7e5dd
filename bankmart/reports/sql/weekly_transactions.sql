SELECT year, week_of_year,
       count(*) AS transaction_volume,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_transaction_value
FROM fact_transactions
JOIN dim_dates ON date_id = transaction_date_id
GROUP BY ALL
