SELECT * EXCLUDE (line_no, file_date),
       if(file_date < DATE '2025-07-01',
          TIMESTAMP '2025-07-01 01:00:00', TIMESTAMP '2026-01-01 01:00:00') AS etl_loaded_at
FROM feed_lines
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY etl_loaded_at DESC, line_no) = 1
