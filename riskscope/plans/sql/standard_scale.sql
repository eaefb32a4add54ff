-- The filled number features, centred and scaled by training statistics.
WITH stacked AS (
    SELECT employee_id, snapshot_date <= '2025-12-31' AS in_train,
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
    FROM employee_snapshots
),
medians AS (
    SELECT feature, median(x) FILTER (in_train AND isfinite(x)) AS fill FROM stacked GROUP BY ALL
),
filled AS (
    SELECT employee_id, in_train, feature, if(isfinite(x), x, fill) AS x
    FROM stacked JOIN medians USING (feature)
),
moments AS (
    SELECT feature, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM filled
    WHERE in_train
    GROUP BY feature
),
scaled AS (
    SELECT *, (x - mean) / deviation AS z FROM filled LEFT JOIN moments USING (feature)
)
SELECT employee_id,
    min(z) FILTER (feature = 'age') AS age,
    min(z) FILTER (feature = 'tenure_months') AS tenure_months,
    min(z) FILTER (feature = 'monthly_salary_annualized') AS monthly_salary_annualized,
    min(z) FILTER (feature = 'overtime_hours_90d') AS overtime_hours_90d,
    min(z) FILTER (feature = 'absences_90d') AS absences_90d,
    min(z) FILTER (feature = 'performance_score') AS performance_score,
    min(z) FILTER (feature = 'engagement_score') AS engagement_score,
    min(z) FILTER (feature = 'manager_changes_12m') AS manager_changes_12m,
    min(z) FILTER (feature = 'months_since_promotion') AS months_since_promotion,
    min(z) FILTER (feature = 'commute_minutes') AS commute_minutes,
    min(z) FILTER (feature = 'training_hours_12m') AS training_hours_12m,
    min(z) FILTER (feature = 'remote_work_ratio') AS remote_work_ratio,
    min(z) FILTER (feature = 'salary_change_pct_12m') AS salary_change_pct_12m,
    min(z) FILTER (feature = 'internal_moves_24m') AS internal_moves_24m
FROM scaled
GROUP BY employee_id
