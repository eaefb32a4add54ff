-- Each model's groups in order of recall and of false positive rate.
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
rates AS (
    SELECT model_id, group_column, group_value,
        coalesce(avg((p >= 0.125)::INT) FILTER (y = 1), 0) AS recall,
        avg((p >= 0.125)::INT) FILTER (y = 0) AS false_positive_rate
    FROM members
    GROUP BY model_id, group_column, group_value
    HAVING count(*) >= 50
)
SELECT model_id, group_column, group_value,
    group_column || ': ' || coalesce(group_value, '(missing)') AS group_label,
    recall, false_positive_rate,
    row_number() OVER (
        PARTITION BY model_id ORDER BY recall, group_column, group_value NULLS LAST
    ) AS recall_rank,
    row_number() OVER (
        PARTITION BY model_id
        ORDER BY false_positive_rate NULLS LAST, group_column, group_value NULLS LAST
    ) AS false_positive_rank
FROM rates
