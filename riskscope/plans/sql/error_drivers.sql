-- Mean contributions within each model's kinds of hit and error.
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
),
means AS (
    SELECT cases.model_id,
        if((p >= 0.125) = (y = 1), 'TRUE_', 'FALSE_') || if(p >= 0.125, 'POSITIVE', 'NEGATIVE')
            AS error_category,
        feature, count(*) AS record_count,
        avg(shap_value) AS mean_signed_shap, avg(abs(shap_value)) AS mean_abs_shap
    FROM cases JOIN contributions USING (score_id)
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY model_id, error_category ORDER BY mean_abs_shap DESC, feature)
        AS rank
FROM means
