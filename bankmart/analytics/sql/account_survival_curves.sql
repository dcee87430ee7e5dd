WITH lives AS (
    SELECT product_name,
           coalesce(close_date <= DATE '2026-01-01', false) AS is_closed,
           (if(is_closed, close_date, DATE '2026-01-01') - open_date)::INTEGER AS lifetime_days
    FROM dim_accounts
    WHERE open_date <= DATE '2026-01-01' AND (close_date IS NULL OR close_date >= open_date)
), steps AS (
    SELECT product_name, lifetime_days,
           (sum(count(*)) OVER (PARTITION BY product_name ORDER BY lifetime_days DESC))::BIGINT
               AS at_risk,
           count(*) FILTER (is_closed) AS closed_count,
           count(*) FILTER (NOT is_closed) AS open_count
    FROM lives
    GROUP BY product_name, lifetime_days
)
SELECT *,
       product(1 - closed_count / at_risk) OVER (PARTITION BY product_name ORDER BY lifetime_days)
           AS survival
FROM steps
