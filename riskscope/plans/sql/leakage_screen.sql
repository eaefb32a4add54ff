-- How well each single column separates the training classes.
WITH train AS (
    SELECT * REPLACE (
        (termination_date IS NOT NULL)::INT AS termination_date,
        (termination_reason IS NOT NULL)::INT AS termination_reason
    )
    FROM employee_snapshots
    WHERE snapshot_date <= '2025-12-31' AND attrition_within_90_days IN (0, 1)
),
screened AS (
    SELECT [
        'age', 'tenure_months', 'monthly_salary_annualized', 'overtime_hours_90d',
        'absences_90d', 'performance_score', 'engagement_score', 'manager_changes_12m',
        'months_since_promotion', 'commute_minutes', 'training_hours_12m',
        'remote_work_ratio', 'salary_change_pct_12m', 'internal_moves_24m',
        'exit_interview_complete', 'final_pay_indicator', 'termination_date',
        'termination_reason'
    ] AS names
),
stacked AS (
    SELECT attrition_within_90_days AS y,
        unnest((FROM screened)) AS column_name,
        unnest([
            age, tenure_months, monthly_salary_annualized, overtime_hours_90d, absences_90d,
            performance_score, engagement_score, manager_changes_12m, months_since_promotion,
            commute_minutes, training_hours_12m, remote_work_ratio, salary_change_pct_12m,
            internal_moves_24m, exit_interview_complete, final_pay_indicator,
            termination_date, termination_reason
        ])::DOUBLE AS p
    FROM train
),
ranked AS (
    SELECT *,
        (sum(1 - y) OVER (PARTITION BY column_name ORDER BY p)
            - sum(1 - y) OVER (PARTITION BY column_name, p) / 2)
            / nullif(sum(1 - y) OVER (PARTITION BY column_name), 0) AS negatives_beaten
    FROM stacked
    WHERE isfinite(p)
),
measured AS (
    SELECT column_name,
        count(*) AS row_count,
        avg(negatives_beaten) FILTER (y = 1) AS roc_auc
    FROM ranked
    GROUP BY column_name
)
SELECT column_name, policy, coalesce(row_count, 0) AS row_count, roc_auc,
    greatest(roc_auc, 1 - roc_auc) AS strength,
    row_number() OVER (ORDER BY round(strength, 10) DESC NULLS LAST, column_name) AS rank
FROM (SELECT unnest(names) AS column_name FROM screened)
    LEFT JOIN measured USING (column_name) LEFT JOIN feature_policy USING (column_name)
