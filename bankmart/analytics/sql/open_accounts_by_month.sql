WITH account_months AS (
    SELECT *,
           CAST(unnest(generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))
                AS DATE) AS month_start
    FROM dim_accounts
    WHERE open_date IS NOT NULL AND (close_date IS NULL OR close_date >= open_date)
)
SELECT branch_id, account_type, month_start,
       count(*) FILTER (date_trunc('month', open_date) = month_start) AS opened,
       count(*) FILTER (date_trunc('month', close_date) = month_start) AS closed,
       count(*) FILTER (open_date <= last_day(month_start)
                        AND (close_date IS NULL OR close_date > last_day(month_start)))
           AS open_at_end
FROM account_months
GROUP BY ALL
