SELECT source_table, key_value, count(*) AS row_count, count(DISTINCT content) AS versions
FROM staged_keys
GROUP BY source_table, key_value
HAVING count(*) > 1 OR key_value IS NULL
