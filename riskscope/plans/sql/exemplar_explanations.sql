-- The five strongest contributions to each model's worked examples.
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
cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
        AND score_id IN (SELECT score_id FROM usable)
),
listed AS (
    SELECT *, 'HIGHEST_RISK' AS example_type, -p AS sort_key FROM cases
    UNION ALL
    SELECT *, 'HIGH_CONFIDENCE_FALSE_POSITIVE', -p FROM cases WHERE y = 0 AND p >= 0.125
    UNION ALL
    SELECT *, 'HIGH_CONFIDENCE_FALSE_NEGATIVE', p FROM cases WHERE y = 1 AND p < 0.125
),
examples AS (
    SELECT model_id, example_type,
        row_number() OVER (PARTITION BY model_id, example_type ORDER BY sort_key, score_id)
            AS example_rank,
        score_id, employee_id, predicted_probability
    FROM listed
    QUALIFY example_rank <= 2
)
SELECT examples.*,
    row_number() OVER (PARTITION BY score_id, example_type ORDER BY abs(shap_value) DESC, feature)
        AS local_rank,
    feature, shap_value
FROM examples JOIN contributions USING (score_id)
QUALIFY local_rank <= 5
