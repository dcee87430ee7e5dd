SELECT source_table,
       count(content) AS rows_extracted,
       count(content) - count(key_value) AS null_key_rows,
       count(content) - count(DISTINCT [key_value]) FILTER (content IS NOT NULL)
           AS duplicates_removed,
       count(DISTINCT key_value) AS rows_kept
FROM unnest(['stg_branches', 'stg_channels', 'stg_dates', 'stg_customers', 'stg_accounts',
             'stg_transactions', 'stg_frauds', 'churn_staging', 'trx_raw']) sources(source_table)
LEFT JOIN staged_keys USING (source_table)
GROUP BY source_table
