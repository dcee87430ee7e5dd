WITH frequencies AS (
    SELECT column_name, value, count(*) AS frequency
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM stg_transactions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
       coalesce(max(frequency) FILTER (value IS NULL), 0) AS null_count,
       count(value) AS distinct_count,
       CAST(max(length(value)) AS INTEGER) AS max_length,
       first(value ORDER BY frequency DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(frequency) FILTER (value IS NOT NULL), 0) AS top_count
FROM (DESCRIBE stg_transactions)
LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
