WITH cells AS (
    SELECT *
    FROM (SELECT transaction_id,
                 CAST(COLUMNS(* EXCLUDE (transaction_id, transaction_date_id, version)) AS VARCHAR)
          FROM sound_transactions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE transaction_id)))
), conflicts AS (
    SELECT transaction_id, column_name, count(*) OVER (PARTITION BY transaction_id) AS disputed
    FROM (SELECT DISTINCT * FROM cells)
    GROUP BY transaction_id, column_name
    HAVING count(*) > 1
)
SELECT column_name,
       count(*) AS conflicting_keys,
       count(*) FILTER (disputed = 1) AS only_conflict_keys,
       min(transaction_id) AS example_key
FROM conflicts
GROUP BY ALL
