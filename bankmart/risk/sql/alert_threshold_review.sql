WITH thresholds AS (
    SELECT DISTINCT CAST(floor(fraud_score * 100) * 0.01 AS DECIMAL(4, 2)) AS threshold
    FROM dim_frauds
)
SELECT threshold,
       count(*) AS alerts_reviewed,
       count(*) FILTER (is_fraud) AS frauds_caught,
       frauds_caught / alerts_reviewed AS "precision",
       frauds_caught / (SELECT nullif(count(fraud_score), 0) FROM dim_frauds WHERE is_fraud)
           AS recall
FROM thresholds
JOIN dim_frauds ON fraud_score >= threshold
GROUP BY threshold
