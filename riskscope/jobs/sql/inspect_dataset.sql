-- The snapshots' size, dates, class balance, departments and policies.
WITH overview AS (
    SELECT count(*) AS row_count,
        (SELECT count(*) FROM (DESCRIBE employee_snapshots)) AS column_count,
        min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
        avg(attrition_within_90_days) AS target_rate
    FROM employee_snapshots
),
balance AS (
    SELECT label, count(attrition_within_90_days) AS row_count
    FROM range(2) AS classes(label) LEFT JOIN employee_snapshots ON attrition_within_90_days = label
    GROUP BY label
)
SELECT 'summary' AS section,
    unnest(['rows', 'columns', 'target_rate', 'first_date', 'last_date']) AS item,
    unnest([row_count, column_count, target_rate, NULL, NULL]) AS amount,
    unnest([NULL, NULL, NULL, first_date, last_date]) AS date_value
FROM overview
UNION ALL
SELECT 'target', label::VARCHAR, row_count, NULL FROM balance
UNION ALL
SELECT 'department', department, count(*), NULL
FROM employee_snapshots
WHERE department IS NOT NULL
GROUP BY department
UNION ALL
SELECT 'policy', policy, count(*), NULL FROM feature_policy GROUP BY policy
