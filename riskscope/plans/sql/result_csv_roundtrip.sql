-- Every case with some of its employee's features.
WITH cases AS (
    SELECT DISTINCT *
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
)
SELECT score_id, model_id, employee_id, cases.snapshot_date, department, location,
    performance_score, commute_minutes, actual_target, predicted_probability
FROM cases LEFT JOIN employee_snapshots USING (employee_id)
