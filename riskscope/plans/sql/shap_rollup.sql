-- Logged slot contributions summed into raw features.
WITH usable AS (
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
)
SELECT score_id, model_id, feature, coalesce(sum(slot_values[slot + 1]), 0) AS shap_value
FROM usable, (features LEFT JOIN feature_slots USING (feature))
GROUP BY ALL
