WITH versions AS (
    SELECT transaction_id, file_date, [*COLUMNS(* EXCLUDE (line_no, file_date))] AS fields
    FROM trx_raw
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id, file_date ORDER BY line_no) = 1
)
SELECT v.file_date,
       count(*) FILTER (earlier.file_date IS NULL) AS new_transactions,
       count(*) FILTER (earlier.fields IS NOT DISTINCT FROM v.fields) AS resent_transactions,
       count(earlier.file_date) FILTER (earlier.fields IS DISTINCT FROM v.fields)
           AS corrected_transactions
FROM versions v
ASOF LEFT JOIN versions earlier
  ON earlier.transaction_id = v.transaction_id AND v.file_date > earlier.file_date
GROUP BY v.file_date
