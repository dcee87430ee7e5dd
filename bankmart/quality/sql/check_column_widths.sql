WITH texts(source_table, column_name, value) AS (
    SELECT 'stg_branches', name, value
    FROM stg_branches UNPIVOT (value FOR name IN (branch_code, branch_name, city, province, region))
    UNION ALL SELECT 'stg_channels', name, value
    FROM stg_channels UNPIVOT (value FOR name IN (channel_name, description))
    UNION ALL SELECT 'stg_customers', name, value
    FROM stg_customers UNPIVOT (value FOR name IN (
        customer_code, full_name, gender, email, phone, segment, job_segment, city, province))
    UNION ALL SELECT 'stg_accounts', name, value
    FROM stg_accounts UNPIVOT (value FOR name IN (
        account_no, product_name, currency, status, interest_rate))
    UNION ALL SELECT 'stg_transactions', name, value
    FROM stg_transactions UNPIVOT (value FOR name IN (
        transaction_code, transaction_type, status, reference_no))
    UNION ALL SELECT 'stg_frauds', name, value
    FROM stg_frauds UNPIVOT (value FOR name IN (transaction_code, fraud_type))
    UNION ALL SELECT 'churn_staging', name, value
    FROM churn_staging UNPIVOT (value FOR name IN (surname, geography, gender))
    UNION ALL SELECT 'trx_raw', name, value
    FROM trx_raw UNPIVOT (value FOR name IN (
        transaction_id, account_id, transaction_type, location, device_id, ip_address, merchant_id,
        channel, customer_occupation))
), limited AS (
    SELECT *,
           CASE WHEN column_name = 'gender' THEN if(source_table = 'churn_staging', 10, 5)
                WHEN column_name = 'ip_address' THEN 45
                WHEN column_name IN ('transaction_code', 'transaction_type', 'reference_no',
                                     'fraud_type', 'geography', 'channel') THEN 50
                WHEN column_name = 'channel_name' THEN 60
                WHEN column_name IN ('city', 'province', 'job_segment', 'product_name', 'currency',
                                     'surname', 'location', 'customer_occupation') THEN 100
                WHEN column_name IN ('branch_name', 'region', 'full_name', 'email') THEN 150
                WHEN column_name = 'description' THEN 255
                ELSE 20 END AS width_limit
    FROM texts
)
SELECT source_table, column_name, width_limit,
       count(*) AS long_values,
       CAST(max(length(value)) AS INTEGER) AS longest
FROM limited
WHERE length(value) > width_limit
GROUP BY ALL
