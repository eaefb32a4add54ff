-- Each model's ROC curve without its redundant points.
WITH cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
),
levels AS (
    SELECT model_id, p, sum(y) AS positives, sum(1 - y) AS negatives FROM cases GROUP BY ALL
),
points AS (
    SELECT model_id, p,
        sum(negatives) OVER falling / sum(negatives) OVER whole AS false_positive_rate,
        sum(positives) OVER falling / sum(positives) OVER whole AS true_positive_rate,
        row_number() OVER falling = 1
            OR lead([positives, negatives]) OVER falling IS DISTINCT FROM [positives, negatives]
            AS kept
    FROM levels
    WINDOW whole AS (PARTITION BY model_id), falling AS (PARTITION BY model_id ORDER BY p DESC)
    QUALIFY sum(positives) OVER whole > 0 AND sum(negatives) OVER whole > 0
)
SELECT model_id, row_number() OVER (PARTITION BY model_id ORDER BY p DESC) AS point_no,
    p AS threshold, false_positive_rate, true_positive_rate
FROM points
WHERE kept
UNION ALL
SELECT DISTINCT model_id, 0, NULL, 0, 0 FROM points
