WITH RECURSIVE contacts(customer_id, contact) AS (
    SELECT customer_id, trim(lower(email), ' ') FROM dim_customers WHERE contains(email, '@')
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g')
    FROM dim_customers
    WHERE regexp_matches(phone, '[1-9]')
), reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM dim_customers
    UNION
    SELECT reach.customer_id, other.customer_id
    FROM reach
    JOIN contacts one ON one.customer_id = reached
    JOIN contacts other USING (contact)
)
SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY customer_id
