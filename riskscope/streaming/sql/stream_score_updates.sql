-- Each acceptable update's score under the saved trees.
WITH RECURSIVE people AS (
    SELECT DISTINCT *
    FROM snapshot_updates
    WHERE employee_id IS NOT NULL AND coalesce(attrition_within_90_days, 0) IN (0, 1)
        AND engagement_score BETWEEN 0 AND 100
),
numbers AS (
    SELECT update_id,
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
    SELECT update_id,
        unnest(['department', 'job_family', 'job_level', 'location', 'employment_type'])
            AS feature,
        unnest([department, job_family, job_level, location, employment_type]) AS x
    FROM people
),
inputs AS (
    SELECT update_id, slot, if(isfinite(x), x, fill_value) AS x
    FROM numbers JOIN feature_slots USING (feature)
    UNION ALL
    SELECT update_id, slot, coalesce((x = category)::DOUBLE, fill_value)
    FROM texts JOIN feature_slots USING (feature)
),
walk AS (
    SELECT update_id, tree_no, node_no FROM people, saved_trees WHERE node_no = 0
    UNION ALL
    SELECT update_id, tree_no, if(x <= split_value, left_no, right_no)
    FROM walk JOIN saved_trees USING (tree_no, node_no) JOIN inputs USING (update_id, slot)
),
sums AS (
    SELECT update_id, sum(leaf_value ORDER BY tree_no) AS log_odds
    FROM walk JOIN saved_trees USING (tree_no, node_no)
    WHERE left_no = -1
    GROUP BY update_id
),
scored AS (
    SELECT *, 1 / (1 + exp(-log_odds)) AS p
    FROM people JOIN sums USING (update_id)
)
SELECT update_id, employee_id, snapshot_date, p AS predicted_probability,
    (p >= 0.125)::BIGINT AS predicted_class
FROM scored
