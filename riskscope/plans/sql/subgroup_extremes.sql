-- Each model's groups with the best and worst recall and the most false alarms.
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
        count(*) AS record_count,
        coalesce(avg((p >= 0.125)::INT) FILTER (y = 1), 0) AS recall,
        avg((p >= 0.125)::INT) FILTER (y = 0) AS false_positive_rate
    FROM members
    GROUP BY model_id, group_column, group_value
    HAVING count(*) >= 50
),
listed AS (
    SELECT *,
        unnest(['highest_recall', 'lowest_recall', 'highest_false_positive_rate']) AS list_name,
        unnest([-recall, recall, -false_positive_rate]) AS sort_key
    FROM rates
)
SELECT model_id, list_name,
    row_number() OVER (
        PARTITION BY model_id, list_name
        ORDER BY sort_key NULLS LAST, group_column, group_value NULLS LAST
    ) AS rank,
    group_column, group_value, record_count, recall, false_positive_rate
FROM listed
QUALIFY rank <= 3
