WITH compared AS (
    SELECT customer_id,
           CASE WHEN o.customer_id IS NULL THEN 'ADDED'
                WHEN n.customer_id IS NULL THEN 'REMOVED'
                ELSE 'CHANGED' END AS change_type,
           concat_ws(',',
             if(o.customer_code IS DISTINCT FROM n.customer_code, 'customer_code', NULL),
             if(o.full_name IS DISTINCT FROM n.full_name, 'full_name', NULL),
             if(o.gender IS DISTINCT FROM n.gender, 'gender', NULL),
             if(o.birth_date IS DISTINCT FROM n.birth_date, 'birth_date', NULL),
             if(o.email IS DISTINCT FROM n.email, 'email', NULL),
             if(o.phone IS DISTINCT FROM n.phone, 'phone', NULL),
             if(o.segment IS DISTINCT FROM n.segment, 'segment', NULL),
             if(o.job_segment IS DISTINCT FROM n.job_segment, 'job_segment', NULL),
             if(o.city IS DISTINCT FROM n.city, 'city', NULL),
             if(o.province IS DISTINCT FROM n.province, 'province', NULL),
             if(o.registration_date IS DISTINCT FROM n.registration_date,
                'registration_date', NULL),
             if(o.branch_id IS DISTINCT FROM n.branch_id, 'branch_id', NULL),
             if(o.is_active IS DISTINCT FROM n.is_active, 'is_active', NULL),
             if(o.credit_score IS DISTINCT FROM n.credit_score, 'credit_score', NULL),
             if(o.estimated_salary IS DISTINCT FROM n.estimated_salary, 'estimated_salary', NULL)
           ) AS differing
    FROM dim_customers o
    FULL JOIN next_dim_customers n USING (customer_id)
)
SELECT customer_id, change_type, if(change_type = 'CHANGED', differing, NULL) AS changed_columns
FROM compared
WHERE differing != ''
