WITH months AS (
    SELECT year, month, month_name,
           count(*) AS transaction_volume,
           CAST(sum(amount) AS DECIMAL(28, 2)) AS total_value
    FROM fact_transactions
    JOIN dim_dates ON date_id = transaction_date_id
    GROUP BY ALL
)
SELECT m.*,
       earlier.total_value AS previous_month_value,
       100 * (m.total_value - earlier.total_value) / nullif(earlier.total_value, 0)
           AS growth_percentage
FROM months m
ASOF LEFT JOIN months earlier ON m.year * 12 + m.month > earlier.year * 12 + earlier.month
