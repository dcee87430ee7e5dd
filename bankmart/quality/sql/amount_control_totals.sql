WITH read_leniently AS (
    SELECT transaction_id,
           if(transaction_date SIMILAR TO ' *\d{4}-\d\d?-\d\d? *',
              TRY_CAST(trim(transaction_date) AS DATE), NULL) AS booked,
           if(amount SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+) *',
              TRY_CAST(amount AS DECIMAL(18, 2)), NULL) AS readable_amount
    FROM stg_transactions
), fates AS (
    SELECT booked, readable_amount, if(transaction_id IS NULL, 'KEYLESS', 'QUARANTINED') AS fate
    FROM (FROM read_leniently
          EXCEPT ALL SELECT transaction_id, transaction_date, amount FROM sound_transactions)
    UNION ALL
    SELECT transaction_date, amount, if(version = 1, 'LOADED', 'SUPERSEDED') FROM sound_transactions
)
SELECT CAST(date_trunc('month', booked) AS DATE) AS month_start, fate,
       count(*) AS row_count,
       CAST(coalesce(sum(readable_amount), 0) AS DECIMAL(28, 2)) AS total_amount
FROM fates
GROUP BY ALL
