-- Each model's row-weighted calibration error.
WITH cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
),
binned AS (
    SELECT *,
        (row_number() OVER (PARTITION BY model_id ORDER BY p, score_id) - 1)
            * least(10, count(*) OVER (PARTITION BY model_id))
            // count(*) OVER (PARTITION BY model_id) + 1 AS calibration_bin
    FROM cases
),
gaps AS (
    SELECT *, avg(y - p) OVER (PARTITION BY model_id, calibration_bin) AS gap FROM binned
)
SELECT model_id,
    count(*) AS row_count,
    avg(y) AS target_prevalence,
    avg(p) AS average_predicted_probability,
    avg((p - y) ^ 2) AS brier_score,
    round(avg(abs(gap)), 10) AS weighted_absolute_calibration_error,
    max(calibration_bin) AS bin_count
FROM gaps
GROUP BY model_id
