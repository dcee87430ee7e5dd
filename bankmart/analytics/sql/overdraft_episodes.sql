WITH counted AS (
    SELECT *,
           lead(transaction_at) OVER account AS next_at,
           row_number() OVER account AS place,
           row_number() OVER (PARTITION BY account_id, balance_after < 0
                              ORDER BY transaction_at, transaction_id) AS place_among_alike
    FROM fact_transactions
    WHERE status = 'SUCCESS' AND account_id IS NOT NULL AND transaction_at IS NOT NULL
      AND balance_after IS NOT NULL
    WINDOW account AS (PARTITION BY account_id ORDER BY transaction_at, transaction_id)
)
SELECT account_id,
       arg_min(transaction_id, place) AS first_transaction_id,
       min(transaction_at) AS started_at,
       arg_max_null(next_at, place) AS cleared_at,
       count(*) AS entry_count,
       min(balance_after) AS lowest_balance,
       greatest(coalesce(cleared_at::DATE, DATE '2026-01-01') - started_at::DATE, 0)::INTEGER
           AS days_overdrawn
FROM counted
WHERE balance_after < 0
GROUP BY account_id, place - place_among_alike
