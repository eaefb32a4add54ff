-- The snapshots' size, date range and share of leavers.
SELECT count(*) AS row_count,
    (SELECT count(*) FROM (DESCRIBE employee_snapshots)) AS column_count,
    min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
    avg(attrition_within_90_days) AS target_rate
FROM employee_snapshots
