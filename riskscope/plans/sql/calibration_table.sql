-- Predicted and observed rates per model and equal-count bin.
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
)
SELECT model_id, calibration_bin,
    count(*) AS record_count,
    avg(p) AS average_predicted_probability,
    avg(y) AS observed_positive_rate,
    round(avg(y) - avg(p), 10) AS calibration_gap,
    abs(calibration_gap) AS absolute_calibration_gap
FROM binned
GROUP BY model_id, calibration_bin
