WITH held AS (
    SELECT customer_id, product_name, count(*) OVER (PARTITION BY product_name) AS holders
    FROM dim_accounts
    WHERE status = 'ACTIVE' AND customer_id IS NOT NULL AND product_name IS NOT NULL
    GROUP BY customer_id, product_name
)
SELECT one.product_name, other.product_name AS other_product, one.holders,
       count(*) AS joint_holders,
       count(*) / one.holders AS confidence,
       count(*) / one.holders / other.holders * (SELECT count(DISTINCT customer_id) FROM held)
           AS lift
FROM held one
JOIN held other ON one.customer_id = other.customer_id AND one.product_name != other.product_name
GROUP BY one.product_name, other.product_name, one.holders, other.holders
