WITH flags(source_table, column_name, raw_value) AS (
    SELECT 'stg_branches', 'is_active', is_active FROM stg_branches WHERE branch_id IS NOT NULL
    UNION ALL
    SELECT 'stg_customers', 'is_active', is_active FROM stg_customers WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT 'stg_frauds', 'is_fraud', is_fraud FROM stg_frauds WHERE transaction_id IS NOT NULL
)
SELECT source_table, column_name, raw_value,
       count(*) AS row_count,
       coalesce(lower(raw_value) = 'true', false) AS loaded_value,
       CASE WHEN raw_value IS NULL THEN 'MISSING'
            WHEN lower(raw_value) IN ('true', 'false') THEN 'OK'
            ELSE 'UNCLEAR' END AS verdict
FROM flags
GROUP BY source_table, column_name, raw_value
