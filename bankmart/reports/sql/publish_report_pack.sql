WITH totals(report_name, row_count, volume, value) AS (
    SELECT 'daily_transactions', count(*), sum(transaction_volume), sum(total_transaction_value)
    FROM daily_transactions
    UNION ALL
    SELECT 'weekly_transactions', count(*), sum(transaction_volume), sum(total_transaction_value)
    FROM weekly_transactions
    UNION ALL
    SELECT 'monthly_growth', count(*), sum(transaction_volume), sum(total_value)
    FROM monthly_growth
    UNION ALL
    SELECT 'top_customers', count(*), sum(transaction_frequency), sum(total_transaction_value)
    FROM top_customers
    UNION ALL
    SELECT 'segment_distribution', count(*), sum(transaction_volume), sum(transaction_value)
    FROM segment_distribution
    UNION ALL
    SELECT 'branch_performance', count(*), sum(transaction_volume), sum(total_transaction_value)
    FROM branch_performance
    UNION ALL
    SELECT 'region_performance', count(*), sum(transaction_volume), sum(total_value)
    FROM region_performance
    UNION ALL
    SELECT 'channel_usage', count(*), sum(transaction_volume), sum(transaction_value)
    FROM channel_usage
    UNION ALL
    SELECT 'digital_migration', count(*), sum(transaction_volume), sum(transaction_value)
    FROM digital_migration
    UNION ALL
    SELECT 'product_performance', count(*), sum(transaction_volume), sum(total_transaction_value)
    FROM product_performance
)
SELECT report_name, row_count,
       CAST(coalesce(volume, 0) AS BIGINT) AS total_volume,
       CAST(value AS DECIMAL(28, 2)) AS total_value,
       CAST((SELECT count(*) FROM fact_transactions) - coalesce(volume, 0) AS BIGINT)
           AS facts_left_out
FROM totals
UNION ALL
SELECT 'fraud_watchlist', count(*), NULL, NULL, NULL FROM fraud_watchlist
