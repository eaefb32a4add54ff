-- Each metric in validation and in test, at the threshold that validation prefers.
WITH cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
        AND snapshot_date BETWEEN '2026-01-01' AND '2026-06-30'
),
dated AS (
    SELECT *, quarter(snapshot_date) AS period FROM cases
),
ranked AS (
    SELECT *,
        avg(y) OVER (PARTITION BY model_id, period ORDER BY p DESC) AS precision_here,
        (sum(1 - y) OVER (PARTITION BY model_id, period ORDER BY p)
            - sum(1 - y) OVER (PARTITION BY model_id, period, p) / 2)
            / nullif(sum(1 - y) OVER (PARTITION BY model_id, period), 0) AS negatives_beaten
    FROM dated
),
grid AS (
    SELECT unnest([0.05, 0.075, 0.1, 0.125, 0.15, 0.175, 0.2, 0.225, 0.25, 0.3, 0.4, 0.5])::DOUBLE
        AS threshold
),
swept AS (
    SELECT model_id, period, threshold,
        avg(negatives_beaten) FILTER (y = 1) AS roc_auc,
        if(min(y) = 0, avg(precision_here) FILTER (y = 1), NULL) AS pr_auc,
        avg((p - y) ^ 2) AS brier_score,
        coalesce(avg(y) FILTER (p >= threshold), 0) AS "precision",
        coalesce(avg((p >= threshold)::INT) FILTER (y = 1), 0) AS recall,
        2 * count(*) FILTER (p >= threshold AND y = 1)
            / greatest(count(*) FILTER (p >= threshold) + sum(y), 1) AS f1
    FROM ranked, grid
    GROUP BY model_id, period, threshold
    HAVING min(y) < max(y)
),
chosen AS (
    SELECT model_id, threshold
    FROM swept
    WHERE period = 1
    QUALIFY row_number() OVER (
        PARTITION BY model_id ORDER BY f1 DESC, "precision" DESC, recall DESC, threshold DESC
    ) = 1
),
stacked AS (
    UNPIVOT swept ON roc_auc, pr_auc, brier_score, "precision", recall, f1
    INTO NAME metric VALUE value
)
SELECT model_id, metric, threshold, v.value AS validation_value, t.value AS test_value,
    round(t.value - v.value, 10) AS gap
FROM stacked AS v JOIN stacked AS t USING (model_id, metric, threshold)
    JOIN chosen USING (model_id, threshold)
WHERE v.period = 1 AND t.period = 2
