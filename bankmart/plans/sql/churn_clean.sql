SELECT * EXCLUDE (row_number)
         REPLACE (CAST(has_cr_card AS BOOLEAN) AS has_cr_card,
                  CAST(is_active_member AS BOOLEAN) AS is_active_member,
                  CAST(exited AS BOOLEAN) AS exited),
       (SELECT coalesce(arg_min(band, below), 'Elder')
        FROM bands WHERE measure = 'age' AND s.age < below) AS age_group,
       (SELECT if(s.balance = 0, 'Zero', coalesce(arg_min(band, below), 'Very High'))
        FROM bands WHERE measure = 'balance' AND s.balance < below) AS balance_segment,
       (SELECT coalesce(arg_min(band, below), 'Exceptional')
        FROM bands WHERE measure = 'credit' AND s.credit_score < below) AS credit_score_segment,
       TIMESTAMP '2026-01-01 01:00:00' AS etl_loaded_at
FROM churn_staging s
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY s) = 1
