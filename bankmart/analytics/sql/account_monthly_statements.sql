WITH active AS (
    SELECT account_id,
           CAST(date_trunc('month', transaction_at) AS DATE) AS month_start,
           count(*) AS entries,
           first(balance_before ORDER BY transaction_at, transaction_id) AS opening,
           sum(amount) FILTER (NOT is_outflow) AS inflow,
           sum(amount) FILTER (is_outflow) AS outflow,
           last(balance_after ORDER BY transaction_at, transaction_id) AS closing
    FROM settled_facts
    GROUP BY ALL
), months AS (
    SELECT account_id,
           CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))
                AS DATE) AS month_start
    FROM active
    GROUP BY account_id
)
SELECT account_id, month_start,
       coalesce(entries, 0) AS entry_count,
       coalesce(opening, last_value(closing IGNORE NULLS) OVER so_far) AS opening_balance,
       CAST(coalesce(inflow, 0) AS DECIMAL(28, 2)) AS money_in,
       CAST(coalesce(outflow, 0) AS DECIMAL(28, 2)) AS money_out,
       last_value(closing IGNORE NULLS) OVER so_far AS closing_balance
FROM months
LEFT JOIN active USING (account_id, month_start)
WINDOW so_far AS (PARTITION BY account_id ORDER BY month_start)
