-- Precision, recall and F1 per model and split.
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
)
SELECT model_id, split,
    count(*) AS row_count,
    coalesce(avg(y) FILTER (p >= 0.125), 0) AS "precision",
    coalesce(avg((p >= 0.125)::INT) FILTER (y = 1), 0) AS recall,
    2 * count(*) FILTER (p >= 0.125 AND y = 1)
        / greatest(count(*) FILTER (p >= 0.125) + sum(y), 1) AS f1
FROM dated
GROUP BY model_id, split
