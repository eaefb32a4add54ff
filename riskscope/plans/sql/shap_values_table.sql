-- Each explained case with its outcome and a column per contribution.
WITH cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
),
usable AS (
    SELECT DISTINCT *
    FROM slot_attributions
    WHERE len(slot_values) = (SELECT count(*) FROM feature_slots)
        AND len(slot_values) = len([v FOR v IN slot_values IF isfinite(v)])
),
features AS (
    SELECT unnest([
        'department', 'job_family', 'job_level', 'location', 'employment_type', 'age',
        'tenure_months', 'monthly_salary_annualized', 'overtime_hours_90d', 'absences_90d',
        'performance_score', 'engagement_score', 'manager_changes_12m',
        'months_since_promotion', 'commute_minutes', 'training_hours_12m',
        'remote_work_ratio', 'salary_change_pct_12m', 'internal_moves_24m'
    ]) AS feature
),
contributions AS (
    SELECT score_id, model_id, feature, coalesce(sum(slot_values[slot + 1]), 0) AS shap_value
    FROM usable, (features LEFT JOIN feature_slots USING (feature))
    GROUP BY ALL
)
SELECT score_id, cases.model_id, employee_id, actual_target, predicted_probability,
    (p >= 0.125)::BIGINT AS predicted_class,
    if((p >= 0.125) = (y = 1), 'TRUE_', 'FALSE_') || if(p >= 0.125, 'POSITIVE', 'NEGATIVE')
        AS error_category,
    min(shap_value) FILTER (feature = 'department') AS department,
    min(shap_value) FILTER (feature = 'job_family') AS job_family,
    min(shap_value) FILTER (feature = 'job_level') AS job_level,
    min(shap_value) FILTER (feature = 'location') AS location,
    min(shap_value) FILTER (feature = 'employment_type') AS employment_type,
    min(shap_value) FILTER (feature = 'age') AS age,
    min(shap_value) FILTER (feature = 'tenure_months') AS tenure_months,
    min(shap_value) FILTER (feature = 'monthly_salary_annualized') AS monthly_salary_annualized,
    min(shap_value) FILTER (feature = 'overtime_hours_90d') AS overtime_hours_90d,
    min(shap_value) FILTER (feature = 'absences_90d') AS absences_90d,
    min(shap_value) FILTER (feature = 'performance_score') AS performance_score,
    min(shap_value) FILTER (feature = 'engagement_score') AS engagement_score,
    min(shap_value) FILTER (feature = 'manager_changes_12m') AS manager_changes_12m,
    min(shap_value) FILTER (feature = 'months_since_promotion') AS months_since_promotion,
    min(shap_value) FILTER (feature = 'commute_minutes') AS commute_minutes,
    min(shap_value) FILTER (feature = 'training_hours_12m') AS training_hours_12m,
    min(shap_value) FILTER (feature = 'remote_work_ratio') AS remote_work_ratio,
    min(shap_value) FILTER (feature = 'salary_change_pct_12m') AS salary_change_pct_12m,
    min(shap_value) FILTER (feature = 'internal_moves_24m') AS internal_moves_24m
FROM cases JOIN contributions USING (score_id)
GROUP BY ALL
