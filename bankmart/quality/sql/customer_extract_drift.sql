WITH sides AS (
    SELECT is_new,
           CAST(COLUMNS(['gender', 'segment', 'job_segment', 'province', 'branch_id', 'is_active',
                         'credit_score_segment', 'salary_segment']) AS VARCHAR)
    FROM (SELECT false AS is_new, * FROM dim_customers
          UNION ALL SELECT true, * FROM next_dim_customers)
), shares AS (
    SELECT trait,
           count(*) FILTER (NOT is_new) AS old_count,
           count(*) FILTER (is_new) AS new_count,
           (old_count + 0.5) / sum(old_count + 0.5) OVER (PARTITION BY trait) AS p,
           (new_count + 0.5) / sum(new_count + 0.5) OVER (PARTITION BY trait) AS q
    FROM sides UNPIVOT INCLUDE NULLS (trait_value FOR trait IN (COLUMNS(* EXCLUDE is_new)))
    GROUP BY trait, trait_value
)
SELECT trait,
       count(*) AS distinct_values,
       count(*) FILTER (old_count = 0) AS new_values,
       count(*) FILTER (new_count = 0) AS vanished_values,
       sum((q - p) * ln(q / p)) AS stability_index
FROM shares
GROUP BY ALL
