-- Every staged date and time, as the loads read it and with slashes, month or day first.
WITH texts(source_table, column_name, raw_value) AS (
    SELECT 'stg_branches', 'open_date', open_date FROM stg_branches
    UNION ALL SELECT 'stg_dates', 'full_date', full_date FROM stg_dates
    UNION ALL SELECT 'stg_customers', name, value FROM stg_customers
              UNPIVOT INCLUDE NULLS (value FOR name IN (birth_date, registration_date))
    UNION ALL SELECT 'stg_accounts', name, value FROM stg_accounts
              UNPIVOT INCLUDE NULLS (value FOR name IN (open_date, close_date))
    UNION ALL SELECT 'stg_transactions', name, value FROM stg_transactions
              UNPIVOT INCLUDE NULLS (value FOR name IN (transaction_date, transaction_at))
    UNION ALL SELECT 'stg_frauds', 'flagged_at', flagged_at FROM stg_frauds
    UNION ALL SELECT 'trx_raw', name, value FROM trx_raw
              UNPIVOT INCLUDE NULLS (value FOR name IN (transaction_date, previous_transaction_date))
)
SELECT *,
       source_table = 'trx_raw' OR column_name LIKE '%at' AS is_time,
       trim(raw_value) AS bare,
       if(regexp_full_match(bare, if(is_time,
              '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?', '\d{4}-\d\d?-\d\d?')),
          TRY_CAST(bare AS TIMESTAMP), NULL) AS iso,
       if(regexp_full_match(bare, '\d\d?/\d\d?/\d{4}' || if(is_time, ' \d\d:\d\d(:\d\d)?', '')),
          bare, NULL) AS slashed,
       try_strptime(slashed, ['%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S']) AS month_first,
       try_strptime(slashed, ['%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S']) AS day_first,
       coalesce(iso, month_first, day_first) AS moment
FROM texts
