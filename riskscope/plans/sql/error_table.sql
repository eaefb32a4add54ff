-- Every case with its employee's features and its kind of error.
WITH cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
)
SELECT score_id, model_id, employee_id, cases.snapshot_date,
    department, job_family, job_level, location, employment_type, age, tenure_months,
    monthly_salary_annualized, overtime_hours_90d, absences_90d, performance_score,
    engagement_score, manager_changes_12m, months_since_promotion, commute_minutes,
    training_hours_12m, remote_work_ratio, salary_change_pct_12m, internal_moves_24m,
    actual_target, predicted_probability,
    (p >= 0.125)::BIGINT AS predicted_class,
    0.125::DOUBLE AS operating_threshold,
    abs(p - 0.125) AS distance_from_threshold,
    predicted_class = y AS prediction_correct,
    if((p >= 0.125) = (y = 1), 'TRUE_', 'FALSE_') || if(p >= 0.125, 'POSITIVE', 'NEGATIVE')
        AS error_category
FROM cases LEFT JOIN employee_snapshots USING (employee_id)
