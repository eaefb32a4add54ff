-- Each explained model's features by mean absolute contribution.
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
),
contributions AS (
    SELECT score_id, model_id, feature, coalesce(sum(slot_values[slot + 1]), 0) AS shap_value
    FROM usable, (features LEFT JOIN feature_slots USING (feature))
    GROUP BY ALL
),
means AS (
    SELECT model_id, feature, count(*) AS row_count,
        avg(abs(shap_value)) AS mean_abs_shap, avg(shap_value) AS mean_signed_shap
    FROM contributions
    GROUP BY ALL
)
SELECT model_id,
    row_number() OVER (PARTITION BY model_id ORDER BY mean_abs_shap DESC, feature) AS rank,
    feature, row_count, mean_abs_shap, mean_signed_shap,
    coalesce(mean_abs_shap / nullif(sum(mean_abs_shap) OVER (PARTITION BY model_id), 0), 0)
        AS importance_share
FROM means
