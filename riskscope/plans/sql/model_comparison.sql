-- Each candidate's quality on the validation employees whom its whole study scored.
WITH cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
        AND snapshot_date BETWEEN '2026-01-01' AND '2026-03-31'
),
latest AS (
    SELECT model_id, study, family, employee_id, y, p
    FROM cases JOIN model_registry USING (model_id)
    QUALIFY row_number() OVER (
        PARTITION BY model_id, employee_id ORDER BY scored_at DESC, score_id DESC
    ) = 1
),
shared AS (
    SELECT *
    FROM latest
    QUALIFY count(*) OVER (PARTITION BY study, employee_id)
        = count(DISTINCT model_id) OVER (PARTITION BY study)
),
ranked AS (
    SELECT *,
        avg(y) OVER (PARTITION BY model_id ORDER BY p DESC) AS precision_here,
        (sum(1 - y) OVER (PARTITION BY model_id ORDER BY p)
            - sum(1 - y) OVER (PARTITION BY model_id, p) / 2)
            / nullif(sum(1 - y) OVER (PARTITION BY model_id), 0) AS negatives_beaten
    FROM shared
)
SELECT model_id, study, family,
    count(*) AS row_count,
    avg(negatives_beaten) FILTER (y = 1) AS roc_auc,
    if(min(y) = 0, avg(precision_here) FILTER (y = 1), NULL) AS pr_auc,
    avg((p - y) ^ 2) AS brier_score,
    max(p) AS max_probability
FROM ranked
GROUP BY model_id, study, family
