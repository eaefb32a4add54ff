-- Error rates per model and pair of workforce groups.
WITH cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
),
members AS (
    SELECT model_id, score_id, y, p, unnest(range(5)) AS place,
        unnest(['department', 'job_family', 'job_level', 'location', 'employment_type'])
            AS group_column,
        unnest([department, job_family, job_level, location, employment_type]) AS group_value
    FROM cases LEFT JOIN employee_snapshots USING (employee_id)
),
pairs AS (
    SELECT a.model_id, a.y, a.p,
        a.group_column AS first_column, a.group_value AS first_value,
        b.group_column AS second_column, b.group_value AS second_value
    FROM members AS a JOIN members AS b ON a.score_id = b.score_id AND a.place < b.place
)
SELECT model_id, first_column, first_value, second_column, second_value,
    count(*) AS record_count,
    count(*) FILTER (y = 1) AS positive_cases,
    count(*) FILTER (p >= 0.125) AS predicted_positive_count,
    coalesce(avg(y) FILTER (p >= 0.125), 0) AS "precision",
    coalesce(avg((p >= 0.125)::INT) FILTER (y = 1), 0) AS recall,
    avg((p >= 0.125)::INT) FILTER (y = 0) AS false_positive_rate
FROM pairs
GROUP BY model_id, first_column, first_value, second_column, second_value
HAVING count(*) >= 50
