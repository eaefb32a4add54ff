-- Each model's precision-recall curve.
WITH cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
),
points AS (
    SELECT DISTINCT model_id, dense_rank() OVER falling AS point_no, p AS threshold,
        avg(y) OVER falling AS "precision", sum(y) OVER falling / sum(y) OVER whole AS recall
    FROM cases
    WINDOW whole AS (PARTITION BY model_id), falling AS (PARTITION BY model_id ORDER BY p DESC)
    QUALIFY sum(y) OVER whole > 0
)
SELECT * FROM points
UNION ALL
SELECT DISTINCT model_id, 0, NULL, 1, 0 FROM points
