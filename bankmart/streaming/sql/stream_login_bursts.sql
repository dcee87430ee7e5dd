WITH events AS (
    SELECT DISTINCT transaction_id, account_id, transaction_date AS t
    FROM feed_lines
    WHERE login_attempts >= 3
      AND transaction_id IS NOT NULL AND account_id IS NOT NULL AND transaction_date IS NOT NULL
), placed AS (
    SELECT *,
           time_bucket(INTERVAL 15 MINUTES, t) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM events
)
SELECT account_id, window_start,
       count(*) AS event_count, min(t) AS first_event_at, max(t) AS last_event_at
FROM placed
GROUP BY ALL
HAVING count(*) >= 3
