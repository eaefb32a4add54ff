-- What each threshold of the grid flags and catches in validation.
WITH cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
        AND snapshot_date BETWEEN '2026-01-01' AND '2026-03-31'
),
grid AS (
    SELECT unnest([0.05, 0.075, 0.1, 0.125, 0.15, 0.175, 0.2, 0.225, 0.25, 0.3, 0.4, 0.5])::DOUBLE
        AS threshold
)
SELECT model_id, threshold,
    count(*) FILTER (p >= threshold) AS predicted_positive_count,
    avg((p >= threshold)::INT) AS predicted_positive_rate,
    coalesce(avg(y) FILTER (p >= threshold), 0) AS "precision",
    coalesce(avg((p >= threshold)::INT) FILTER (y = 1), 0) AS recall,
    2 * count(*) FILTER (p >= threshold AND y = 1)
        / greatest(count(*) FILTER (p >= threshold) + sum(y), 1) AS f1,
    count(*) FILTER (p >= threshold AND y = 1) AS true_positive,
    count(*) FILTER (p >= threshold AND y = 0) AS false_positive,
    count(*) FILTER (p < threshold AND y = 0) AS true_negative,
    count(*) FILTER (p < threshold AND y = 1) AS false_negative,
    coalesce(avg((p >= threshold)::INT) FILTER (y = 1), 0) AS positive_capture_rate
FROM cases, grid
GROUP BY model_id, threshold
