-- Cases per model, actual class and predicted class.
WITH cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
)
SELECT model_id, actual, predicted,
    count(*) FILTER (y = actual AND (p >= 0.125)::INT = predicted) AS record_count
FROM cases, range(2) AS a(actual), range(2) AS b(predicted)
GROUP BY ALL
