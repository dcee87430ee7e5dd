WITH delays AS (
    SELECT CAST(transaction_at AS DATE) AS happened, transaction_date AS booked, amount
    FROM fact_transactions
    WHERE happened IS NOT NULL AND booked IS NOT NULL
)
SELECT CAST(date_trunc('month', happened) AS DATE) AS month_start,
       count(*) AS transaction_volume,
       count(*) FILTER (booked > happened) AS booked_late,
       count(*) FILTER (booked > last_day(happened)) AS booked_after_month,
       CAST(coalesce(sum(amount) FILTER (booked > last_day(happened)), 0) AS DECIMAL(28, 2))
           AS value_after_month,
       CAST(max(booked - happened) AS INTEGER) AS longest_delay_days
FROM delays
GROUP BY ALL
