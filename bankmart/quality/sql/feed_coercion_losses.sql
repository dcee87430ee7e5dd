WITH staged AS (
    SELECT file_date, count(*) AS lines,
           count(COLUMNS('transaction_date|amount|balance|_age|duration|attempts'))
    FROM trx_raw
    GROUP BY file_date
), converted AS (
    SELECT file_date, count(COLUMNS('transaction_date|amount|balance|_age|duration|attempts'))
    FROM feed_lines
    GROUP BY file_date
)
SELECT file_date, name AS column_name,
       lines - s.value AS staged_nulls,
       s.value - c.value AS lost_values,
       c.value AS converted_values
FROM (UNPIVOT staged ON COLUMNS(* EXCLUDE (file_date, lines))) s
JOIN (UNPIVOT converted ON COLUMNS(* EXCLUDE (file_date))) c USING (file_date, name)
