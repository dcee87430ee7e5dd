SELECT * REPLACE (
       coalesce(upper(list_filter(['Tabungan', 'Deposito', 'Giro'],
                                  lambda word: contains(product_name, word))[1]),
                'NULL') AS account_type,
       TRY_CAST(trim(s.open_date) AS DATE) AS open_date,
       TRY_CAST(trim(s.close_date) AS DATE) AS close_date)
FROM stg_accounts s
WHERE account_id IS NOT NULL
  AND (s.open_date IS NULL
       OR s.open_date SIMILAR TO ' *\d{4}-\d\d?-\d\d? *'
          AND TRY_CAST(trim(s.open_date) AS DATE) IS NOT NULL)
  AND (s.close_date IS NULL
       OR s.close_date SIMILAR TO ' *\d{4}-\d\d?-\d\d? *'
          AND TRY_CAST(trim(s.close_date) AS DATE) IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY s) = 1
