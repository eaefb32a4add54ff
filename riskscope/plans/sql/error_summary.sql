-- Each model's hits and errors.
WITH cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
)
SELECT model_id,
    count(*) AS row_count,
    count(*) FILTER (p >= 0.125 AND y = 1) AS true_positive,
    count(*) FILTER (p >= 0.125 AND y = 0) AS false_positive,
    count(*) FILTER (p < 0.125 AND y = 0) AS true_negative,
    count(*) FILTER (p < 0.125 AND y = 1) AS false_negative,
    count(*) FILTER ((p >= 0.125) <> (y = 1)) AS error_count
FROM cases
GROUP BY model_id
