-- Daily hits and errors of each validly locked model.
WITH cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
),
valid_locks AS (
    SELECT *
    FROM model_locks
    WHERE status = 'LOCKED_BEFORE_FINAL_TEST' AND NOT test_used_for_selection
        AND operating_threshold BETWEEN 0 AND 1
),
daily AS (
    SELECT *, scored_at::DATE AS score_day FROM cases JOIN valid_locks USING (model_id)
)
SELECT model_id, score_day,
    count(*) AS row_count,
    count(*) FILTER (p >= operating_threshold AND y = 1) AS true_positive,
    count(*) FILTER (p >= operating_threshold AND y = 0) AS false_positive,
    count(*) FILTER (p < operating_threshold AND y = 0) AS true_negative,
    count(*) FILTER (p < operating_threshold AND y = 1) AS false_negative,
    count(*) FILTER ((p >= operating_threshold) <> (y = 1)) AS error_count
FROM daily
GROUP BY model_id, score_day
