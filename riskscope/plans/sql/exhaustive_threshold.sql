-- Each model's best threshold among all its validation scores, next to the grid's best F1.
WITH cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
        AND snapshot_date BETWEEN '2026-01-01' AND '2026-03-31'
),
grid AS (
    SELECT unnest([0.05, 0.075, 0.1, 0.125, 0.15, 0.175, 0.2, 0.225, 0.25, 0.3, 0.4, 0.5])::DOUBLE
        AS threshold
),
swept AS (
    SELECT model_id, threshold,
        2 * count(*) FILTER (p >= threshold AND y = 1)
            / greatest(count(*) FILTER (p >= threshold) + sum(y), 1) AS f1
    FROM cases, grid
    GROUP BY model_id, threshold
),
tried AS (
    SELECT DISTINCT model_id, p AS threshold,
        avg(y) OVER falling AS "precision",
        sum(y) OVER falling / greatest(sum(y) OVER whole, 1) AS recall,
        2 * sum(y) OVER falling / (count(*) OVER falling + sum(y) OVER whole) AS f1,
        count(*) OVER falling AS predicted_positive_count
    FROM cases
    WINDOW whole AS (PARTITION BY model_id), falling AS (PARTITION BY model_id ORDER BY p DESC)
)
SELECT *, count(*) OVER (PARTITION BY model_id) AS thresholds_tried,
    (SELECT max(f1) FROM swept WHERE swept.model_id = tried.model_id) AS grid_f1
FROM tried
QUALIFY row_number() OVER (
    PARTITION BY model_id ORDER BY f1 DESC, "precision" DESC, recall DESC, threshold DESC
) = 1
