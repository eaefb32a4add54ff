-- Exact percentiles and class means of each model's cases.
WITH cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
)
SELECT model_id,
    count(*) AS row_count,
    quantile_cont(p, 0.0) AS p0,
    quantile_cont(p, 0.25) AS p25,
    quantile_cont(p, 0.5) AS p50,
    quantile_cont(p, 0.75) AS p75,
    quantile_cont(p, 0.9) AS p90,
    quantile_cont(p, 0.95) AS p95,
    quantile_cont(p, 0.99) AS p99,
    quantile_cont(p, 1.0) AS p100,
    avg(p) FILTER (y = 1) AS mean_positive_score,
    avg(p) FILTER (y = 0) AS mean_negative_score
FROM cases
GROUP BY model_id
