-- The text features with the most frequent training values in their gaps.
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
vocabulary AS (
    SELECT feature, category,
        row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) = 1 AS is_mode
    FROM train_text
    WHERE category IS NOT NULL
    GROUP BY feature, category
),
modes AS (
    SELECT feature, category FROM vocabulary WHERE is_mode
)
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
        AS employment_type
FROM employee_snapshots AS s
