-- The five strongest contributions to each flagged score.
WITH scores AS (
    SELECT DISTINCT *, predicted_probability AS p
    FROM model_scores
    WHERE predicted_probability BETWEEN 0 AND 1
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
SELECT score_id, scores.model_id, employee_id, predicted_probability,
    row_number() OVER (PARTITION BY score_id ORDER BY abs(shap_value) DESC, feature) AS local_rank,
    feature, shap_value, abs(shap_value) AS absolute_shap_value,
    if(shap_value > 0, 'higher', 'lower') AS direction
FROM scores JOIN contributions USING (score_id)
WHERE p >= 0.125
QUALIFY local_rank <= 5
