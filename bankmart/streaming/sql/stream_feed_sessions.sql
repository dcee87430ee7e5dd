WITH events AS (
    SELECT DISTINCT transaction_id, account_id, transaction_date AS t
    FROM feed_lines
    WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND transaction_date IS NOT NULL
), gaps AS (
    SELECT *, t > lag(t) OVER (PARTITION BY account_id ORDER BY t) + INTERVAL 1800 SECONDS AS is_new
    FROM events
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY account_id ORDER BY t) AS session_no
    FROM gaps
)
SELECT account_id, min(t) AS session_start, max(t) AS session_end, count(*) AS event_count
FROM numbered
GROUP BY account_id, session_no
