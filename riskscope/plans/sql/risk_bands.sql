-- Capture, lift and gains per model and risk decile.
WITH cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
),
banded AS (
    SELECT *,
        (row_number() OVER (PARTITION BY model_id ORDER BY p DESC, score_id) - 1)
            * least(10, count(*) OVER (PARTITION BY model_id))
            // count(*) OVER (PARTITION BY model_id) + 1 AS risk_band
    FROM cases
),
bands AS (
    SELECT model_id, risk_band,
        count(*) AS record_count,
        count(*) FILTER (y = 1) AS positive_cases,
        avg(p) AS average_predicted_probability,
        avg(y) AS observed_positive_rate
    FROM banded
    GROUP BY model_id, risk_band
)
SELECT *,
    record_count / sum(record_count) OVER whole AS population_share,
    positive_cases / greatest(sum(positive_cases) OVER whole, 1) AS band_positive_capture_rate,
    band_positive_capture_rate / population_share AS lift,
    (sum(record_count) OVER so_far)::BIGINT AS cumulative_record_count,
    cumulative_record_count / sum(record_count) OVER whole AS cumulative_population_rate,
    (sum(positive_cases) OVER so_far)::BIGINT AS cumulative_positive_cases,
    cumulative_positive_cases / greatest(sum(positive_cases) OVER whole, 1)
        AS cumulative_capture_rate,
    cumulative_capture_rate / cumulative_population_rate AS cumulative_lift
FROM bands
WINDOW whole AS (PARTITION BY model_id), so_far AS (PARTITION BY model_id ORDER BY risk_band)
