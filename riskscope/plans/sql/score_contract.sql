-- Faults in the labels and probabilities that each model logged.
WITH logged AS (
    SELECT score_id, model_id, actual_target AS y, predicted_probability AS p,
        count(*) AS deliveries
    FROM model_scores
    GROUP BY ALL
)
SELECT model_id,
    count(*) AS row_count,
    sum(deliveries - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (y IS NULL) AS null_labels,
    count(*) FILTER (y NOT IN (0, 1)) AS non_binary_labels,
    count(*) FILTER (p IS NULL OR NOT isfinite(p)) AS non_finite_scores,
    count(*) FILTER (isfinite(p) AND (p < 0 OR p > 1)) AS out_of_range_scores,
    count(*) FILTER (y IN (0, 1) AND p BETWEEN 0 AND 1) AS usable_rows,
    count(DISTINCT y) FILTER (y IN (0, 1) AND p BETWEEN 0 AND 1) = 2 AS has_both_classes,
    usable_rows = row_count AS passed
FROM logged
GROUP BY model_id
