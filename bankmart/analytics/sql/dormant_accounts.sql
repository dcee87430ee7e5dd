WITH activity AS (
    SELECT *,
           (SELECT max(transaction_date)
            FROM fact_transactions f
            WHERE f.account_id = a.account_id AND f.status = 'SUCCESS'
              AND transaction_date <= DATE '2026-01-01') AS last_activity_date
    FROM dim_accounts a
)
SELECT account_id, customer_id, last_activity_date,
       CAST(DATE '2026-01-01' - coalesce(last_activity_date, open_date) AS INTEGER) AS idle_days,
       EXISTS (SELECT 1
               FROM activity other
               WHERE other.customer_id = a.customer_id AND other.account_id != a.account_id
                 AND DATE '2026-01-01' - other.last_activity_date < 180) AS owner_active_elsewhere
FROM activity a
WHERE status = 'ACTIVE' AND (idle_days >= 180 OR idle_days IS NULL)
