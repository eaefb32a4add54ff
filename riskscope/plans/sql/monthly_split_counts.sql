-- Snapshots and leavers per calendar month.
SELECT date_trunc('month', snapshot_date)::DATE AS month_start,
    CASE
        WHEN snapshot_date <= '2025-12-31' THEN 'train'
        WHEN snapshot_date BETWEEN '2026-01-01' AND '2026-03-31' THEN 'validation'
        WHEN snapshot_date BETWEEN '2026-04-01' AND '2026-06-30' THEN 'test'
        ELSE 'unassigned'
    END AS split,
    count(*) AS row_count,
    count(*) FILTER (attrition_within_90_days = 1) AS positive_cases
FROM employee_snapshots
GROUP BY ALL
