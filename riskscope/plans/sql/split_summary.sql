-- Size, prevalence and dates of every split.
WITH dated AS (
    SELECT *,
        CASE
            WHEN snapshot_date <= '2025-12-31' THEN 'train'
            WHEN snapshot_date BETWEEN '2026-01-01' AND '2026-03-31' THEN 'validation'
            WHEN snapshot_date BETWEEN '2026-04-01' AND '2026-06-30' THEN 'test'
            ELSE 'unassigned'
        END AS split
    FROM employee_snapshots
),
expected AS (
    SELECT unnest(['train', 'validation', 'test', 'unassigned']) AS split, unnest(range(4)) AS place
),
counted AS (
    SELECT place, split, count(employee_id) AS row_count,
        count(*) FILTER (attrition_within_90_days IN (0, 1)) AS labelled_rows,
        count(*) FILTER (attrition_within_90_days = 1) AS positive_cases,
        positive_cases / nullif(labelled_rows, 0) AS prevalence,
        min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
    FROM expected LEFT JOIN dated USING (split)
    GROUP BY place, split
)
SELECT * EXCLUDE (place),
    if(place IN (1, 2), (lag(last_date) OVER (ORDER BY place) < first_date) IS TRUE, NULL)
        AS separated
FROM counted
