-- Each snapshot's split.
SELECT employee_id, snapshot_date,
    CASE
        WHEN snapshot_date <= '2025-12-31' THEN 'train'
        WHEN snapshot_date BETWEEN '2026-01-01' AND '2026-03-31' THEN 'validation'
        WHEN snapshot_date BETWEEN '2026-04-01' AND '2026-06-30' THEN 'test'
        ELSE 'unassigned'
    END AS split
FROM employee_snapshots
