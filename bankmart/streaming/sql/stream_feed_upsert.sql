SELECT * EXCLUDE (line_no, file_date), file_date
FROM feed_lines
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_date DESC, line_no) = 1
