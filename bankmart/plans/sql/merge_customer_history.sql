WITH january AS (
    SELECT customer_id, segment, branch_id, is_active, credit_score_segment FROM dim_customers
), february AS (
    SELECT customer_id, segment, branch_id, is_active, credit_score_segment FROM next_dim_customers
), versions AS (
    SELECT *, DATE '2026-01-01' AS valid_from, NULL AS valid_to
    FROM (FROM january INTERSECT FROM february)
    UNION ALL
    SELECT *, DATE '2026-01-01', DATE '2026-02-01' FROM (FROM january EXCEPT FROM february)
    UNION ALL SELECT *, DATE '2026-02-01', NULL FROM (FROM february EXCEPT FROM january)
)
SELECT customer_id, valid_from, valid_to, valid_to IS NULL AS is_current,
       segment, branch_id, is_active, credit_score_segment
FROM versions
