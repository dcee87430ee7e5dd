WITH counted AS (
    SELECT *,
           greatest(coalesce(first(balance_before) OVER account, 0), 0) AS opening,
           coalesce(sum(amount) FILTER (is_outflow) OVER account, 0) AS spent,
           coalesce(sum(amount) FILTER (NOT is_outflow) OVER account, 0) AS received
    FROM signed_facts
    WHERE status = 'SUCCESS' AND amount > 0 AND account_id IS NOT NULL AND transaction_at IS NOT NULL
    WINDOW account AS (PARTITION BY account_id ORDER BY transaction_at, transaction_id)
), funds(account_id, kind, id, day, low, high) AS (
    SELECT account_id, 'INFLOW', transaction_id, transaction_at::DATE,
           opening + received - amount, opening + received
    FROM counted WHERE NOT is_outflow
    UNION ALL SELECT DISTINCT account_id, 'OPENING', NULL, NULL, 0, opening FROM counted
    UNION ALL SELECT account_id, 'UNCOVERED', NULL, NULL, max(opening + received), max(spent)
              FROM counted GROUP BY account_id
)
SELECT transaction_id AS outflow_id, kind AS fund_kind, id AS inflow_id, account_id,
       (least(spent, high) - greatest(spent - amount, low))::DECIMAL(18, 2) AS matched_amount,
       (transaction_at::DATE - day)::INTEGER AS held_days
FROM counted JOIN funds USING (account_id)
WHERE is_outflow AND least(spent, high) > greatest(spent - amount, low)
