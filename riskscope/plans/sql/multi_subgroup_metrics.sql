-- The saved trees' validation metric record per workforce group.
WITH RECURSIVE people AS (
    SELECT * FROM employee_snapshots
    WHERE attrition_within_90_days IN (0, 1) AND snapshot_date BETWEEN '2026-01-01' AND '2026-03-31'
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
    SELECT *, attrition_within_90_days AS y, 1 / (1 + exp(-log_odds)) AS p
    FROM people JOIN sums USING (employee_id)
),
members AS (
    SELECT y, p,
        unnest(['department', 'job_family', 'job_level', 'location', 'employment_type'])
            AS group_column,
        unnest([department, job_family, job_level, location, employment_type]) AS group_value
    FROM scored
),
ranked AS (
    SELECT *,
        avg(y) OVER (PARTITION BY group_column, group_value ORDER BY p DESC) AS precision_here,
        (sum(1 - y) OVER (PARTITION BY group_column, group_value ORDER BY p)
            - sum(1 - y) OVER (PARTITION BY group_column, group_value, p) / 2)
            / nullif(sum(1 - y) OVER (PARTITION BY group_column, group_value), 0) AS negatives_beaten
    FROM members
)
SELECT group_column, group_value,
    count(*) AS record_count,
    count(*) FILTER (y = 1) AS positive_cases,
    avg(y) AS positive_prevalence,
    avg(p) AS average_predicted_probability,
    count(*) FILTER (p >= 0.125) AS predicted_positive_count,
    avg((p >= 0.125)::INT) AS predicted_positive_rate,
    avg(negatives_beaten) FILTER (y = 1) AS roc_auc,
    if(min(y) = 0, avg(precision_here) FILTER (y = 1), NULL) AS pr_auc,
    avg((p - y) ^ 2) AS brier_score,
    coalesce(avg(y) FILTER (p >= 0.125), 0) AS "precision",
    coalesce(avg((p >= 0.125)::INT) FILTER (y = 1), 0) AS recall,
    avg((p >= 0.125)::INT) FILTER (y = 0) AS false_positive_rate,
    avg((p < 0.125)::INT) FILTER (y = 1) AS false_negative_rate,
    count(*) FILTER (p >= 0.125 AND y = 1) AS true_positive,
    count(*) FILTER (p >= 0.125 AND y = 0) AS false_positive,
    count(*) FILTER (p < 0.125 AND y = 0) AS true_negative,
    count(*) FILTER (p < 0.125 AND y = 1) AS false_negative
FROM ranked
GROUP BY group_column, group_value
HAVING count(*) >= 50
