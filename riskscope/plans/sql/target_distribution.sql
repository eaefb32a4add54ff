-- Snapshots per class.
SELECT label, count(attrition_within_90_days) AS row_count
FROM range(2) AS classes(label) LEFT JOIN employee_snapshots ON attrition_within_90_days = label
GROUP BY label
