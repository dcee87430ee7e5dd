SELECT * REPLACE (TRY_CAST(trim(s.birth_date) AS DATE) AS birth_date,
                  TRY_CAST(trim(s.registration_date) AS DATE) AS registration_date,
                  coalesce(lower(s.is_active) = 'true', false) AS is_active),
       CAST(year(age(DATE '2026-01-01', TRY_CAST(trim(s.birth_date) AS DATE))) AS SMALLINT) AS age,
       (SELECT coalesce(arg_min(band, below), 'Exceptional')
        FROM bands WHERE measure = 'credit' AND s.credit_score < below) AS credit_score_segment,
       (SELECT coalesce(arg_min(band, below), 'High')
        FROM bands WHERE measure = 'salary' AND s.estimated_salary < below) AS salary_segment,
       TIMESTAMP '2026-01-01 01:00:00' AS etl_loaded_at
FROM stg_customers s
WHERE customer_id IS NOT NULL
  AND (s.birth_date IS NULL
       OR s.birth_date SIMILAR TO ' *\d{4}-\d\d?-\d\d? *'
          AND TRY_CAST(trim(s.birth_date) AS DATE) IS NOT NULL)
  AND (s.registration_date IS NULL
       OR s.registration_date SIMILAR TO ' *\d{4}-\d\d?-\d\d? *'
          AND TRY_CAST(trim(s.registration_date) AS DATE) IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY s) = 1
