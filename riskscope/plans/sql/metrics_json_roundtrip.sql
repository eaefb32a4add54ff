-- Each registered model with the size, prevalence and Brier score of its cases.
WITH cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
)
SELECT model_id, study, family, settings, count(y) AS row_count, avg(y) AS target_prevalence,
    avg((p - y) ^ 2) AS brier_score
FROM model_registry LEFT JOIN cases USING (model_id)
GROUP BY ALL
