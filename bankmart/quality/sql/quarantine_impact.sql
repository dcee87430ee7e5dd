WITH texts(source_table, key, named) AS (
    SELECT 'stg_branches', CAST(branch_id AS VARCHAR), ['open_date=' || open_date] FROM stg_branches
    UNION ALL
    SELECT 'stg_dates', full_date, ['full_date=' || full_date] FROM stg_dates
    UNION ALL
    SELECT 'stg_customers', customer_id,
           ['birth_date=' || birth_date, 'registration_date=' || registration_date]
    FROM stg_customers
    UNION ALL
    SELECT 'stg_accounts', account_id, ['open_date=' || open_date, 'close_date=' || close_date]
    FROM stg_accounts
    UNION ALL
    SELECT 'stg_transactions', transaction_id,
           ['transaction_date=' || transaction_date, 'transaction_at=' || transaction_at,
            'amount=' || amount, 'balance_before=' || balance_before,
            'balance_after=' || balance_after]
    FROM stg_transactions
    UNION ALL
    SELECT 'stg_frauds', transaction_id,
           ['fraud_score=' || fraud_score, 'flagged_at=' || flagged_at]
    FROM stg_frauds
), failures AS (
    SELECT source_table, list(column_name || '=' || raw_value) AS failing
    FROM strict_cast_failures
    GROUP BY source_table
), keys AS (
    SELECT source_table,
           count(*) FILTER (list_has_any(named, failing)) AS unsound,
           count(*) AS versions
    FROM texts
    JOIN failures USING (source_table)
    WHERE key IS NOT NULL
    GROUP BY source_table, key
)
SELECT source_table,
       CAST(coalesce(sum(unsound), 0) AS BIGINT) AS rows_quarantined,
       count(*) FILTER (unsound = versions) AS keys_lost,
       count(*) FILTER (unsound BETWEEN 1 AND versions - 1) AS keys_rescued
FROM unnest(['stg_branches', 'stg_dates', 'stg_customers', 'stg_accounts', 'stg_transactions',
             'stg_frauds']) sources(source_table)
LEFT JOIN keys USING (source_table)
GROUP BY source_table
