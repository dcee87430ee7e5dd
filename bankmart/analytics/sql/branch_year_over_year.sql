WITH monthly AS (
    SELECT branch_id,
           CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
           region,
           CAST(sum(amount) AS DECIMAL(28, 2)) AS total_value
    FROM fact_transactions
    JOIN dim_branches USING (branch_id)
    WHERE amount IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
       CAST(sum(m.total_value) OVER (PARTITION BY m.branch_id, year(m.month_start)
                                     ORDER BY m.month_start) AS DECIMAL(28, 2))
           AS year_to_date_value,
       prior.total_value AS prior_year_value,
       100 * (m.total_value - prior.total_value) / nullif(prior.total_value, 0)
           AS growth_percentage,
       CAST(rank() OVER (PARTITION BY m.region, m.month_start ORDER BY m.total_value DESC)
            AS INTEGER) AS region_rank
FROM monthly m
LEFT JOIN monthly AS prior
       ON prior.branch_id = m.branch_id AND prior.month_start + INTERVAL 1 YEAR = m.month_start
