-- The population stability index of each feature in validation and test, against training.
WITH people AS (
    SELECT *,
        CASE
            WHEN snapshot_date <= '2025-12-31' THEN 'train'
            WHEN snapshot_date <= '2026-03-31' THEN 'validation'
            WHEN snapshot_date <= '2026-06-30' THEN 'test'
        END AS split
    FROM employee_snapshots
),
numbers AS (
    SELECT split,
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
placed AS (
    SELECT *,
        count(*) FILTER (split = 'train' AND isfinite(x)) OVER (
            PARTITION BY feature ORDER BY x RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
        ) AS below,
        count(*) FILTER (split = 'train') OVER (PARTITION BY feature, x) AS tied,
        count(*) FILTER (split = 'train' AND isfinite(x)) OVER (PARTITION BY feature) AS known
    FROM numbers
),
binned AS (
    SELECT split, feature,
        if(isfinite(x), concat(
            least(below * 10 // greatest(known, 1), 9),
            if(tied * 10 >= greatest(known, 1), ' alone', '')
        ), NULL) AS bin
    FROM placed
    UNION ALL
    SELECT split,
        unnest(['department', 'job_family', 'job_level', 'location', 'employment_type']),
        unnest([department, job_family, job_level, location, employment_type])
    FROM people
),
counted AS (
    SELECT later AS split, feature, bin,
        count(*) FILTER (binned.split = 'train') AS a,
        count(*) FILTER (binned.split = later) AS b
    FROM binned JOIN (VALUES ('validation'), ('test')) AS t(later)
        ON binned.split IN ('train', later)
    GROUP BY later, feature, bin
),
shares AS (
    SELECT *,
        (a + 0.5e0) / sum(a + 0.5e0) OVER (PARTITION BY split, feature) AS p,
        (b + 0.5e0) / sum(b + 0.5e0) OVER (PARTITION BY split, feature) AS q
    FROM counted
)
SELECT split, feature,
    sum(a)::BIGINT AS train_rows,
    sum(b)::BIGINT AS row_count,
    sum((q - p) * ln(q / p)) AS stability_index,
    sum(if(bin IS NULL, a, 0)) / sum(a) AS train_missing_rate,
    sum(if(bin IS NULL, b, 0)) / sum(b) AS missing_rate
FROM shares
GROUP BY split, feature
HAVING sum(a) > 0 AND sum(b) > 0
