-- DuckDB counts edits in bytes, so a pair's code points are first renamed to single bytes.
WITH people AS (
    SELECT customer_id, birth_date,
           regexp_replace(trim(lower(full_name), ' '), ' +', ' ', 'g') AS name
    FROM dim_customers
    WHERE name != ''
), pairs AS (
    SELECT one.customer_id, other.customer_id AS other_customer_id, one.birth_date,
           one.name, other.name AS other_name,
           list_distinct(string_split(one.name || other.name, '')) AS alphabet
    FROM people one
    JOIN people other ON one.birth_date = other.birth_date AND one.customer_id < other.customer_id
)
SELECT customer_id, other_customer_id, birth_date,
       CAST(levenshtein(
           array_to_string([chr(list_position(alphabet, c)) FOR c IN split(name, '')], ''),
           array_to_string([chr(list_position(alphabet, c)) FOR c IN split(other_name, '')], '')
       ) AS INTEGER) AS edit_distance
FROM pairs
WHERE edit_distance <= 2
