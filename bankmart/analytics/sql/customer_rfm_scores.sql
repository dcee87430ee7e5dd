WITH measures AS (
    SELECT customer_id,
           CAST(DATE '2026-01-01' - max(transaction_date) AS INTEGER) AS recency_days,
           count(*) AS frequency,
           CAST(sum(amount) AS DECIMAL(28, 2)) AS total_value
    FROM fact_transactions
    SEMI JOIN dim_customers USING (customer_id)
    WHERE status = 'SUCCESS' AND amount IS NOT NULL AND transaction_date <= DATE '2026-01-01'
    GROUP BY customer_id
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER)
           AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER)
           AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_value) - 1) // count(*) OVER () AS INTEGER)
           AS value_score
FROM measures
