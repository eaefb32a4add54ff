-- Each explained model's mean contribution per category, or per decile, of each feature.
WITH scores AS (
    SELECT DISTINCT * FROM model_scores WHERE predicted_probability BETWEEN 0 AND 1
),
usable AS (
    SELECT DISTINCT score_id, slot_values
    FROM slot_attributions
    WHERE len(slot_values) = (SELECT count(*) FROM feature_slots)
        AND len(slot_values) = len([v FOR v IN slot_values IF isfinite(v)])
),
explained AS (
    SELECT *
    FROM scores JOIN usable USING (score_id) LEFT JOIN employee_snapshots USING (employee_id)
),
raw AS (
    SELECT score_id, model_id, slot_values,
        unnest([
            'age', 'tenure_months', 'monthly_salary_annualized', 'overtime_hours_90d',
            'absences_90d', 'performance_score', 'engagement_score', 'manager_changes_12m',
            'months_since_promotion', 'commute_minutes', 'training_hours_12m',
            'remote_work_ratio', 'salary_change_pct_12m', 'internal_moves_24m'
        ]) AS feature,
        unnest([
            age, tenure_months, monthly_salary_annualized, overtime_hours_90d, absences_90d,
            performance_score, engagement_score, manager_changes_12m, months_since_promotion,
            commute_minutes, training_hours_12m, remote_work_ratio, salary_change_pct_12m,
            internal_moves_24m
        ])::DOUBLE AS x
    FROM explained
    UNION ALL BY NAME
    SELECT score_id, model_id, slot_values,
        unnest(['department', 'job_family', 'job_level', 'location', 'employment_type']) AS feature,
        unnest([department, job_family, job_level, location, employment_type]) AS category
    FROM explained
),
contributions AS (
    SELECT score_id, model_id, feature, raw.category, if(isfinite(x), x, NULL) AS number,
        coalesce(sum(slot_values[slot + 1]), 0) AS shap_value
    FROM raw LEFT JOIN feature_slots USING (feature)
    GROUP BY ALL
),
placed AS (
    SELECT *,
        rank() OVER (PARTITION BY model_id, feature ORDER BY number NULLS LAST) - 1 AS below,
        count(*) OVER (PARTITION BY model_id, feature, number) AS tied,
        greatest(count(number) OVER (PARTITION BY model_id, feature), 1) AS known
    FROM contributions
),
binned AS (
    SELECT *,
        if(number IS NULL, NULL, dense_rank() OVER (
            PARTITION BY model_id, feature ORDER BY below * 10 // known, tied * 10 >= known
        )) AS value_bin
    FROM placed
)
SELECT model_id, feature, category, value_bin,
    min(number) AS lowest_value,
    max(number) AS highest_value,
    count(*) AS record_count,
    avg(shap_value) AS mean_signed_shap,
    avg(abs(shap_value)) AS mean_abs_shap
FROM binned
GROUP BY ALL
