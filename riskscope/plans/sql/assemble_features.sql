-- Each employee's filled numbers followed by their indicators.
WITH train AS (
    SELECT * FROM employee_snapshots WHERE snapshot_date <= '2025-12-31'
),
medians AS (
    SELECT
        median(age::DOUBLE) FILTER (isfinite(age)) AS age,
        median(tenure_months::DOUBLE) FILTER (isfinite(tenure_months)) AS tenure_months,
        median(monthly_salary_annualized::DOUBLE) FILTER (isfinite(monthly_salary_annualized))
            AS monthly_salary_annualized,
        median(overtime_hours_90d::DOUBLE) FILTER (isfinite(overtime_hours_90d))
            AS overtime_hours_90d,
        median(absences_90d::DOUBLE) FILTER (isfinite(absences_90d)) AS absences_90d,
        median(performance_score::DOUBLE) FILTER (isfinite(performance_score))
            AS performance_score,
        median(engagement_score::DOUBLE) FILTER (isfinite(engagement_score))
            AS engagement_score,
        median(manager_changes_12m::DOUBLE) FILTER (isfinite(manager_changes_12m))
            AS manager_changes_12m,
        median(months_since_promotion::DOUBLE) FILTER (isfinite(months_since_promotion))
            AS months_since_promotion,
        median(commute_minutes::DOUBLE) FILTER (isfinite(commute_minutes)) AS commute_minutes,
        median(training_hours_12m::DOUBLE) FILTER (isfinite(training_hours_12m))
            AS training_hours_12m,
        median(remote_work_ratio::DOUBLE) FILTER (isfinite(remote_work_ratio))
            AS remote_work_ratio,
        median(salary_change_pct_12m::DOUBLE) FILTER (isfinite(salary_change_pct_12m))
            AS salary_change_pct_12m,
        median(internal_moves_24m::DOUBLE) FILTER (isfinite(internal_moves_24m))
            AS internal_moves_24m
    FROM train
),
train_text AS (
    SELECT
        unnest(['department', 'job_family', 'job_level', 'location', 'employment_type'])
            AS feature,
        unnest([department, job_family, job_level, location, employment_type]) AS category
    FROM train
),
vocabulary AS (
    SELECT feature, category,
        row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) = 1 AS is_mode
    FROM train_text
    WHERE category IS NOT NULL
    GROUP BY feature, category
),
modes AS (
    SELECT feature, category FROM vocabulary WHERE is_mode
),
filled AS (
    SELECT employee_id,
        coalesce(s.department, (SELECT category FROM modes WHERE feature = 'department'))
            AS department,
        coalesce(s.job_family, (SELECT category FROM modes WHERE feature = 'job_family'))
            AS job_family,
        coalesce(s.job_level, (SELECT category FROM modes WHERE feature = 'job_level'))
            AS job_level,
        coalesce(s.location, (SELECT category FROM modes WHERE feature = 'location'))
            AS location,
        coalesce(s.employment_type, (SELECT category FROM modes WHERE feature = 'employment_type'))
            AS employment_type,
        if(isfinite(s.age), s.age, medians.age) AS age,
        if(isfinite(s.tenure_months), s.tenure_months, medians.tenure_months)
            AS tenure_months,
        if(isfinite(s.monthly_salary_annualized), s.monthly_salary_annualized, medians.monthly_salary_annualized)
            AS monthly_salary_annualized,
        if(isfinite(s.overtime_hours_90d), s.overtime_hours_90d, medians.overtime_hours_90d)
            AS overtime_hours_90d,
        if(isfinite(s.absences_90d), s.absences_90d, medians.absences_90d) AS absences_90d,
        if(isfinite(s.performance_score), s.performance_score, medians.performance_score)
            AS performance_score,
        if(isfinite(s.engagement_score), s.engagement_score, medians.engagement_score)
            AS engagement_score,
        if(isfinite(s.manager_changes_12m), s.manager_changes_12m, medians.manager_changes_12m)
            AS manager_changes_12m,
        if(isfinite(s.months_since_promotion), s.months_since_promotion, medians.months_since_promotion)
            AS months_since_promotion,
        if(isfinite(s.commute_minutes), s.commute_minutes, medians.commute_minutes)
            AS commute_minutes,
        if(isfinite(s.training_hours_12m), s.training_hours_12m, medians.training_hours_12m)
            AS training_hours_12m,
        if(isfinite(s.remote_work_ratio), s.remote_work_ratio, medians.remote_work_ratio)
            AS remote_work_ratio,
        if(isfinite(s.salary_change_pct_12m), s.salary_change_pct_12m, medians.salary_change_pct_12m)
            AS salary_change_pct_12m,
        if(isfinite(s.internal_moves_24m), s.internal_moves_24m, medians.internal_moves_24m)
            AS internal_moves_24m
    FROM employee_snapshots AS s, medians
),
lists AS (
    SELECT map(list(feature), list(categories)) AS words
    FROM (SELECT feature, list(category ORDER BY category) AS categories FROM vocabulary GROUP BY 1)
)
SELECT employee_id,
    flatten([
        list_where(
            [filled.age, filled.tenure_months, filled.monthly_salary_annualized,
             filled.overtime_hours_90d, filled.absences_90d, filled.performance_score,
             filled.engagement_score, filled.manager_changes_12m,
             filled.months_since_promotion, filled.commute_minutes,
             filled.training_hours_12m, filled.remote_work_ratio,
             filled.salary_change_pct_12m, filled.internal_moves_24m],
            [m IS NOT NULL FOR m IN (SELECT list_value(*COLUMNS(*)) FROM medians)]
        ),
        [(c = department)::DOUBLE FOR c IN coalesce(words['department'], [])],
        [(c = job_family)::DOUBLE FOR c IN coalesce(words['job_family'], [])],
        [(c = job_level)::DOUBLE FOR c IN coalesce(words['job_level'], [])],
        [(c = location)::DOUBLE FOR c IN coalesce(words['location'], [])],
        [(c = employment_type)::DOUBLE FOR c IN coalesce(words['employment_type'], [])]
    ]) AS features
FROM filled, lists
