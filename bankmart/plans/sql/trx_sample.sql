SELECT * EXCLUDE (line_no, file_date), TIMESTAMP '2026-01-01 01:00:00' AS etl_loaded_at
FROM feed_lines
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no) = 1
