-- ROC-AUC per model and split with DeLong's standard error, from each employee's latest case.
WITH cases AS (
    SELECT *, actual_target AS y, predicted_probability AS p,
        CASE
            WHEN snapshot_date <= '2025-12-31' THEN 'train'
            WHEN snapshot_date <= '2026-03-31' THEN 'validation'
            WHEN snapshot_date <= '2026-06-30' THEN 'test'
            ELSE 'unassigned'
        END AS split
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
    QUALIFY row_number() OVER (
        PARTITION BY model_id, split, employee_id ORDER BY scored_at DESC, score_id DESC
    ) = 1
),
placed AS (
    SELECT *,
        (sum(1 - y) OVER rising - sum(1 - y) OVER tied / 2) / nullif(sum(1 - y) OVER whole, 0)
            AS negatives_beaten,
        (sum(y) OVER rising - sum(y) OVER tied / 2) / nullif(sum(y) OVER whole, 0)
            AS positives_beaten
    FROM cases
    WINDOW whole AS (PARTITION BY model_id, split),
        rising AS (PARTITION BY model_id, split ORDER BY p),
        tied AS (PARTITION BY model_id, split, p)
)
SELECT model_id, split,
    count(*) AS row_count,
    sum(y)::BIGINT AS positive_cases,
    avg(negatives_beaten) FILTER (y = 1) AS roc_auc,
    sqrt(
        var_samp(negatives_beaten) FILTER (y = 1) / sum(y)
        + var_samp(positives_beaten) FILTER (y = 0) / sum(1 - y)
    ) AS standard_error,
    greatest(roc_auc - 1.96 * standard_error, 0) AS lower_bound,
    least(roc_auc + 1.96 * standard_error, 1) AS upper_bound
FROM placed
GROUP BY model_id, split
HAVING sum(y) > 1 AND sum(1 - y) > 1
