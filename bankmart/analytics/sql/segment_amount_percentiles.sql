WITH sorted AS (
    SELECT segment, transaction_type, count(*) AS n, list(amount ORDER BY amount) AS amounts
    FROM fact_transactions
    JOIN dim_customers USING (customer_id)
    WHERE amount IS NOT NULL
    GROUP BY ALL
)
SELECT segment, transaction_type,
       n AS transaction_volume,
       amounts[(50 * n + 99) // 100] AS median_amount,
       amounts[(90 * n + 99) // 100] AS p90_amount,
       amounts[(99 * n + 99) // 100] AS p99_amount,
       amounts[n] AS max_amount
FROM sorted
