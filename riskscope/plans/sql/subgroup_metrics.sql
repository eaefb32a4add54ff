-- The metric record per model and workforce group.
WITH cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
),
members AS (
    SELECT model_id, score_id, y, p,
        unnest(['department', 'job_family', 'job_level', 'location', 'employment_type'])
            AS group_column,
        unnest([department, job_family, job_level, location, employment_type]) AS group_value
    FROM cases LEFT JOIN employee_snapshots USING (employee_id)
),
ranked AS (
    SELECT *,
        avg(y) OVER (PARTITION BY model_id, group_column, group_value ORDER BY p DESC) AS precision_here,
        (sum(1 - y) OVER (PARTITION BY model_id, group_column, group_value ORDER BY p)
            - sum(1 - y) OVER (PARTITION BY model_id, group_column, group_value, p) / 2)
            / nullif(sum(1 - y) OVER (PARTITION BY model_id, group_column, group_value), 0) AS negatives_beaten
    FROM members
)
SELECT model_id, group_column, group_value,
    count(*) AS record_count,
    count(*) FILTER (y = 1) AS positive_cases,
    avg(y) AS positive_prevalence,
    avg(p) AS average_predicted_probability,
    count(*) FILTER (p >= 0.125) AS predicted_positive_count,
    avg((p >= 0.125)::INT) AS predicted_positive_rate,
    avg(negatives_beaten) FILTER (y = 1) AS roc_auc,
    if(min(y) = 0, avg(precision_here) FILTER (y = 1), NULL) AS pr_auc,
    avg((p - y) ^ 2) AS brier_score,
    coalesce(avg(y) FILTER (p >= 0.125), 0) AS "precision",
    coalesce(avg((p >= 0.125)::INT) FILTER (y = 1), 0) AS recall,
    avg((p >= 0.125)::INT) FILTER (y = 0) AS false_positive_rate,
    avg((p < 0.125)::INT) FILTER (y = 1) AS false_negative_rate,
    count(*) FILTER (p >= 0.125 AND y = 1) AS true_positive,
    count(*) FILTER (p >= 0.125 AND y = 0) AS false_positive,
    count(*) FILTER (p < 0.125 AND y = 0) AS true_negative,
    count(*) FILTER (p < 0.125 AND y = 1) AS false_negative
FROM ranked
GROUP BY model_id, group_column, group_value
HAVING count(*) >= 50
