-- The days between the labelled rows of neighbouring splits.
WITH dated AS (
    SELECT *,
        CASE
            WHEN snapshot_date <= '2025-12-31' THEN 'train'
            WHEN snapshot_date BETWEEN '2026-01-01' AND '2026-03-31' THEN 'validation'
            WHEN snapshot_date BETWEEN '2026-04-01' AND '2026-06-30' THEN 'test'
            ELSE 'unassigned'
        END AS split
    FROM employee_snapshots
    WHERE attrition_within_90_days IN (0, 1)
),
expected AS (
    SELECT unnest(['train', 'validation', 'test', 'unassigned']) AS split, unnest(range(4)) AS place
),
spans AS (
    SELECT place, split, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
    FROM expected LEFT JOIN dated USING (split)
    GROUP BY ALL
)
SELECT earlier.split AS earlier_split, later.split AS later_split,
    earlier.last_date AS earlier_last_date, later.first_date AS later_first_date,
    later.first_date - earlier.last_date AS gap_days,
    (gap_days > 0) IS TRUE AS separated, (gap_days > 90) IS TRUE AS covers_horizon
FROM spans AS earlier JOIN spans AS later ON later.place = earlier.place + 1
WHERE later.split <> 'unassigned'
