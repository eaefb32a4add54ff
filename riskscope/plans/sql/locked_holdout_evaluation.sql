-- Each lock's verdict and, where it permits them, the model's test metrics.
WITH cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
        AND snapshot_date BETWEEN '2026-04-01' AND '2026-06-30'
),
ranked AS (
    SELECT *,
        avg(y) OVER (PARTITION BY model_id ORDER BY p DESC) AS precision_here,
        (sum(1 - y) OVER (PARTITION BY model_id ORDER BY p)
            - sum(1 - y) OVER (PARTITION BY model_id, p) / 2)
            / nullif(sum(1 - y) OVER (PARTITION BY model_id), 0) AS negatives_beaten
    FROM cases
),
records AS (
    SELECT model_id,
        count(*) AS row_count,
        avg(y) AS target_prevalence,
        min(operating_threshold) AS threshold,
        count(*) FILTER (p >= operating_threshold) AS predicted_positive_count,
        avg((p >= operating_threshold)::INT) AS predicted_positive_rate,
        avg(negatives_beaten) FILTER (y = 1) AS roc_auc,
        if(min(y) = 0, avg(precision_here) FILTER (y = 1), NULL) AS pr_auc,
        avg((p - y) ^ 2) AS brier_score,
        coalesce(avg(y) FILTER (p >= operating_threshold), 0) AS "precision",
        coalesce(avg((p >= operating_threshold)::INT) FILTER (y = 1), 0) AS recall,
        2 * count(*) FILTER (p >= operating_threshold AND y = 1)
            / greatest(count(*) FILTER (p >= operating_threshold) + sum(y), 1) AS f1,
        count(*) FILTER (p >= operating_threshold AND y = 1) AS true_positive,
        count(*) FILTER (p >= operating_threshold AND y = 0) AS false_positive,
        count(*) FILTER (p < operating_threshold AND y = 0) AS true_negative,
        count(*) FILTER (p < operating_threshold AND y = 1) AS false_negative
    FROM ranked JOIN model_locks USING (model_id)
    GROUP BY model_id
    HAVING min(y) < max(y)
),
verdicts AS (
    SELECT model_id,
        CASE
            WHEN status IS DISTINCT FROM 'LOCKED_BEFORE_FINAL_TEST' THEN 'bad_status'
            WHEN test_used_for_selection IS NOT FALSE THEN 'test_used'
            WHEN (operating_threshold BETWEEN 0 AND 1) IS NOT TRUE THEN 'bad_threshold'
            WHEN model_id NOT IN (SELECT model_id FROM records) THEN 'too_few_classes'
            ELSE 'evaluated'
        END AS verdict
    FROM model_locks
)
SELECT verdicts.*, records.* EXCLUDE (model_id)
FROM verdicts LEFT JOIN records ON records.model_id = verdicts.model_id AND verdict = 'evaluated'
