-- The place of each employee's text values in the training vocabularies.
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
        row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS hot_index,
        row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) = 1 AS is_mode
    FROM train_text
    WHERE category IS NOT NULL
    GROUP BY feature, category
),
modes AS (
    SELECT feature, category FROM vocabulary WHERE is_mode
),
stacked AS (
    SELECT employee_id,
        unnest(['department', 'job_family', 'job_level', 'location', 'employment_type'])
            AS feature,
        unnest([department, job_family, job_level, location, employment_type]) AS stored
    FROM employee_snapshots
),
filled AS (
    SELECT employee_id, feature, coalesce(stored, category) AS category
    FROM stacked LEFT JOIN modes USING (feature)
)
SELECT employee_id, feature, category,
    (SELECT count(*) FROM vocabulary AS v WHERE v.feature = filled.feature) AS width, hot_index
FROM filled LEFT JOIN vocabulary USING (feature, category)
