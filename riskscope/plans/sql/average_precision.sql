-- Average precision per model and split.
WITH cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
),
dated AS (
    SELECT *,
        CASE
            WHEN snapshot_date <= '2025-12-31' THEN 'train'
            WHEN snapshot_date BETWEEN '2026-01-01' AND '2026-03-31' THEN 'validation'
            WHEN snapshot_date BETWEEN '2026-04-01' AND '2026-06-30' THEN 'test'
            ELSE 'unassigned'
        END AS split
    FROM cases
),
ranked AS (
    SELECT *, avg(y) OVER (PARTITION BY model_id, split ORDER BY p DESC) AS precision_here
    FROM dated
)
SELECT model_id, split, count(*) AS row_count, avg(y) AS target_prevalence,
    coalesce(avg(precision_here) FILTER (y = 1), 0) AS average_precision
FROM ranked
GROUP BY model_id, split
