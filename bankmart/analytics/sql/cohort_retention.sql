WITH members AS (
    SELECT customer_id,
           CAST(date_trunc('month', registration_date) AS DATE) AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dim_customers
)
SELECT cohort_month,
       CAST(date_diff('month', cohort_month, transaction_date) AS INTEGER) AS months_since,
       cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM fact_transactions
JOIN members USING (customer_id)
WHERE status = 'SUCCESS' AND transaction_date >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
