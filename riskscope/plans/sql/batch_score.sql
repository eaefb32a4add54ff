-- Every employee's score under the saved trees.
WITH RECURSIVE people AS (
    SELECT * FROM employee_snapshots
),
numbers AS (
    SELECT employee_id,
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
    FROM people
),
texts AS (
    SELECT employee_id,
        unnest(['department', 'job_family', 'job_level', 'location', 'employment_type'])
            AS feature,
        unnest([department, job_family, job_level, location, employment_type]) AS x
    FROM people
),
inputs AS (
    SELECT employee_id, slot, if(isfinite(x), x, fill_value) AS x
    FROM numbers JOIN feature_slots USING (feature)
    UNION ALL
    SELECT employee_id, slot, coalesce((x = category)::DOUBLE, fill_value)
    FROM texts JOIN feature_slots USING (feature)
),
walk AS (
    SELECT employee_id, tree_no, node_no FROM people, saved_trees WHERE node_no = 0
    UNION ALL
    SELECT employee_id, tree_no, if(x <= split_value, left_no, right_no)
    FROM walk JOIN saved_trees USING (tree_no, node_no) JOIN inputs USING (employee_id, slot)
),
sums AS (
    SELECT employee_id, sum(leaf_value ORDER BY tree_no) AS log_odds
    FROM walk JOIN saved_trees USING (tree_no, node_no)
    WHERE left_no = -1
    GROUP BY employee_id
),
scored AS (
    SELECT *, 1 / (1 + exp(-log_odds)) AS p
    FROM people JOIN sums USING (employee_id)
)
SELECT employee_id, snapshot_date, log_odds, p AS predicted_probability,
    (p >= 0.125)::BIGINT AS predicted_class
FROM scored
