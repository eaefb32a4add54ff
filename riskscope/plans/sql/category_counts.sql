-- The ranked values of each text feature.
WITH stacked AS (
    SELECT snapshot_date,
        unnest(['department', 'job_family', 'job_level', 'location', 'employment_type'])
            AS feature,
        unnest([department, job_family, job_level, location, employment_type]) AS category
    FROM employee_snapshots
)
SELECT feature, category, count(*) AS row_count,
    count(*) FILTER (snapshot_date <= '2025-12-31') AS train_rows,
    row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) AS rank
FROM stacked
WHERE category IS NOT NULL
GROUP BY feature, category
