SELECT branch_id, branch_code, branch_name, city, province, region,
       coalesce(list_filter(['KCU', 'KK', 'KCP'], lambda kind: contains(branch_code, kind))[1],
                'NULL') AS branch_type,
       TRY_CAST(trim(s.open_date) AS DATE) AS open_date,
       coalesce(lower(s.is_active) = 'true', false) AS is_active,
       TIMESTAMP '2026-01-01 01:00:00' AS etl_loaded_at
FROM stg_branches s
WHERE branch_id IS NOT NULL
  AND (s.open_date IS NULL
       OR s.open_date SIMILAR TO ' *\d{4}-\d\d?-\d\d? *'
          AND TRY_CAST(trim(s.open_date) AS DATE) IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY branch_id ORDER BY s) = 1
