-- Each study's best logistic or boosting model in validation.
WITH cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
        AND snapshot_date BETWEEN '2026-01-01' AND '2026-03-31'
),
grid AS (
    SELECT unnest([0.05, 0.075, 0.1, 0.125, 0.15, 0.175, 0.2, 0.225, 0.25, 0.3, 0.4, 0.5])::DOUBLE
        AS threshold
),
swept AS (
    SELECT model_id, threshold,
        coalesce(avg(y) FILTER (p >= threshold), 0) AS "precision",
        coalesce(avg((p >= threshold)::INT) FILTER (y = 1), 0) AS recall,
        2 * count(*) FILTER (p >= threshold AND y = 1)
            / greatest(count(*) FILTER (p >= threshold) + sum(y), 1) AS f1
    FROM cases, grid
    GROUP BY model_id, threshold
),
best AS (
    SELECT *
    FROM swept
    QUALIFY row_number() OVER (
        PARTITION BY model_id ORDER BY f1 DESC, "precision" DESC, recall DESC, threshold DESC
    ) = 1
)
SELECT study, model_id, family, threshold, f1, count(*) OVER (PARTITION BY study) AS candidate_count
FROM best JOIN model_registry USING (model_id)
WHERE family IN ('logistic', 'boosting')
QUALIFY row_number() OVER (PARTITION BY study ORDER BY f1 DESC, family <> 'logistic', model_id) = 1
