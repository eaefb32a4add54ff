-- Quality per model and calendar month.
WITH cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
        AND snapshot_date IS NOT NULL
),
monthly AS (
    SELECT *, date_trunc('month', snapshot_date)::DATE AS month_start FROM cases
),
ranked AS (
    SELECT *,
        avg(y) OVER (PARTITION BY model_id, month_start ORDER BY p DESC) AS precision_here,
        (sum(1 - y) OVER (PARTITION BY model_id, month_start ORDER BY p)
            - sum(1 - y) OVER (PARTITION BY model_id, month_start, p) / 2)
            / nullif(sum(1 - y) OVER (PARTITION BY model_id, month_start), 0) AS negatives_beaten
    FROM monthly
)
SELECT model_id, month_start,
    count(*) AS row_count,
    avg(y) AS target_prevalence,
    avg(p) AS average_predicted_probability,
    avg((p - y) ^ 2) AS brier_score,
    avg(negatives_beaten) FILTER (y = 1) AS roc_auc,
    if(min(y) = 0, avg(precision_here) FILTER (y = 1), NULL) AS pr_auc,
    avg((p >= 0.125)::INT) AS predicted_positive_rate,
    coalesce(avg(y) FILTER (p >= 0.125), 0) AS "precision",
    coalesce(avg((p >= 0.125)::INT) FILTER (y = 1), 0) AS recall,
    2 * count(*) FILTER (p >= 0.125 AND y = 1)
        / greatest(count(*) FILTER (p >= 0.125) + sum(y), 1) AS f1
FROM ranked
GROUP BY model_id, month_start
