WITH traits AS (
    SELECT exited, age_group, balance_segment, credit_score_segment, geography, gender,
           CAST(num_of_products AS VARCHAR) AS num_of_products,
           CAST(is_active_member AS VARCHAR) AS is_active_member
    FROM churn_clean
)
SELECT trait, trait_value,
       count(*) AS customers,
       count(exited) AS labelled,
       count(*) FILTER (exited) AS exits,
       avg(CAST(exited AS INTEGER)) AS churn_rate,
       churn_rate / (SELECT nullif(avg(CAST(exited AS INTEGER)), 0) FROM traits) AS lift
FROM traits UNPIVOT INCLUDE NULLS (trait_value FOR trait IN (COLUMNS(* EXCLUDE (exited))))
GROUP BY trait, trait_value
