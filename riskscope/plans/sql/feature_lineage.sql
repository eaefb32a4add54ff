-- The feature and category behind each slot of the fitted encoding.
WITH train AS (
    SELECT * FROM employee_snapshots WHERE snapshot_date <= '2025-12-31'
),
train_text AS (
    SELECT
        unnest(['department', 'job_family', 'job_level', 'location', 'employment_type'])
            AS feature,
        unnest([department, job_family, job_level, location, employment_type]) AS category
    FROM train
),
train_numbers AS (
    SELECT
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
    FROM train
),
table_columns AS (
    SELECT column_name, column_type, row_number() OVER () AS column_no
    FROM (DESCRIBE employee_snapshots)
),
slots AS (
    SELECT feature, category FROM train_text WHERE category IS NOT NULL
    UNION
    SELECT feature, NULL FROM train_numbers WHERE isfinite(x)
)
SELECT row_number() OVER (ORDER BY category IS NOT NULL, column_no, category) - 1 AS slot,
    coalesce('cat__' || feature || '_' || category, 'num__' || feature) AS slot_name,
    feature, category
FROM slots JOIN table_columns ON column_name = feature
