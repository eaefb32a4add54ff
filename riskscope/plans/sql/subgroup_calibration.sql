-- The calibration error within each workforce group and of the whole model.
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
    UNION ALL
    SELECT model_id, score_id, y, p, NULL, NULL FROM cases
),
binned AS (
    SELECT *,
        (row_number() OVER (PARTITION BY model_id, group_column, group_value ORDER BY p, score_id) - 1)
            * least(10, count(*) OVER (PARTITION BY model_id, group_column, group_value))
            // count(*) OVER (PARTITION BY model_id, group_column, group_value) + 1 AS bin_no
    FROM members
),
gaps AS (
    SELECT *, avg(y - p) OVER (PARTITION BY model_id, group_column, group_value, bin_no) AS gap
    FROM binned
),
overall AS (
    SELECT model_id, round(avg(abs(gap)), 10) AS model_error
    FROM gaps
    WHERE group_column IS NULL
    GROUP BY model_id
)
SELECT model_id, group_column, group_value,
    count(*) AS record_count,
    avg(y) AS observed_positive_rate,
    avg(p) AS average_predicted_probability,
    round(avg(abs(gap)), 10) AS calibration_error,
    min(model_error) AS model_calibration_error
FROM gaps JOIN overall USING (model_id)
WHERE group_column IS NOT NULL
GROUP BY model_id, group_column, group_value
HAVING count(*) >= 50
