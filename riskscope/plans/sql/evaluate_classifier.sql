-- The metric record of each model that has both classes.
WITH cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
),
ranked AS (
    SELECT *,
        avg(y) OVER (PARTITION BY model_id ORDER BY p DESC) AS precision_here,
        (sum(1 - y) OVER (PARTITION BY model_id ORDER BY p)
            - sum(1 - y) OVER (PARTITION BY model_id, p) / 2)
            / nullif(sum(1 - y) OVER (PARTITION BY model_id), 0) AS negatives_beaten
    FROM cases
)
SELECT model_id,
    count(*) AS row_count,
    avg(y) AS target_prevalence,
    0.125::DOUBLE AS threshold,
    count(*) FILTER (p >= 0.125) AS predicted_positive_count,
    avg((p >= 0.125)::INT) AS predicted_positive_rate,
    avg(negatives_beaten) FILTER (y = 1) AS roc_auc,
    if(min(y) = 0, avg(precision_here) FILTER (y = 1), NULL) AS pr_auc,
    avg((p - y) ^ 2) AS brier_score,
    coalesce(avg(y) FILTER (p >= 0.125), 0) AS "precision",
    coalesce(avg((p >= 0.125)::INT) FILTER (y = 1), 0) AS recall,
    2 * count(*) FILTER (p >= 0.125 AND y = 1)
        / greatest(count(*) FILTER (p >= 0.125) + sum(y), 1) AS f1,
    count(*) FILTER (p >= 0.125 AND y = 1) AS true_positive,
    count(*) FILTER (p >= 0.125 AND y = 0) AS false_positive,
    count(*) FILTER (p < 0.125 AND y = 0) AS true_negative,
    count(*) FILTER (p < 0.125 AND y = 1) AS false_negative
FROM ranked
GROUP BY model_id
HAVING min(y) < max(y)
