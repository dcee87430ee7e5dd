WITH days AS (
    SELECT full_date,
           CASE WHEN is_holiday THEN 'HOLIDAY' WHEN is_weekend THEN 'WEEKEND' ELSE 'WORKDAY' END
               AS day_type,
           count(*) OVER (PARTITION BY day_type) AS days_of_type
    FROM build_calendar
), hours AS (
    SELECT channel_id, day_type, days_of_type, full_date,
           CAST(hour(transaction_at) AS INTEGER) AS hour_of_day,
           count(*) AS volume
    FROM fact_transactions
    SEMI JOIN dim_channels USING (channel_id)
    JOIN days ON full_date = CAST(transaction_at AS DATE)
    GROUP BY ALL
)
SELECT channel_id, day_type, hour_of_day,
       CAST(sum(volume) AS BIGINT) AS transaction_volume,
       sum(volume) / max(days_of_type) AS mean_per_day,
       max(volume) AS peak_volume,
       first(full_date ORDER BY volume DESC, full_date) AS peak_date
FROM hours
GROUP BY ALL
