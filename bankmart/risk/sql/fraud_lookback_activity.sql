WITH pairs AS (
    SELECT f.transaction_id, f.account_id, f.transaction_at AS t, flagged_at,
           other.transaction_id AS other_id, other.transaction_at AS other_at, other.amount,
           other_at >= t - INTERVAL 168 HOURS AND other_at < t AS is_prior
    FROM fact_transactions f
    JOIN dim_frauds USING (transaction_id)
    JOIN fact_transactions other USING (account_id)
    WHERE is_fraud AND f.transaction_at IS NOT NULL
)
SELECT transaction_id, account_id,
       count(*) FILTER (is_prior) AS prior_count,
       CAST(coalesce(sum(amount) FILTER (is_prior), 0) AS DECIMAL(28, 2)) AS prior_value,
       arg_max(other_id, (other_at, other_id)) FILTER (other_at < t) AS previous_transaction_id,
       if(flagged_at IS NULL, NULL, count(*) FILTER (other_at > t AND other_at <= flagged_at))
           AS count_until_flagged
FROM pairs
GROUP BY transaction_id, account_id, flagged_at
