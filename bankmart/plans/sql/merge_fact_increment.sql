WITH cleaned AS (
    SELECT *, coalesce(transaction_date >= DATE '2025-12-01', false) AS is_new
    FROM sound_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id, is_new ORDER BY version) = 1
), marked AS (
    SELECT *, NOT is_new AND bool_or(is_new) OVER (PARTITION BY transaction_id) AS is_replaced
    FROM cleaned
)
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
       count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_replaced) AS rows_removed,
       count(*) FILTER (is_new) AS rows_added,
       count(*) FILTER (NOT is_replaced) AS rows_after,
       CAST(sum(amount) FILTER (NOT is_replaced) AS DECIMAL(28, 2)) AS total_amount
FROM marked
GROUP BY ALL
