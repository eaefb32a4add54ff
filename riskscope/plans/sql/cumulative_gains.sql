-- Validation gains and lift per model, percent by percent.
WITH cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
        AND snapshot_date BETWEEN '2026-01-01' AND '2026-03-31'
),
banded AS (
    SELECT *,
        (row_number() OVER (PARTITION BY model_id ORDER BY p DESC, score_id) - 1)
            * least(100, count(*) OVER (PARTITION BY model_id))
            // count(*) OVER (PARTITION BY model_id) + 1 AS point_no
    FROM cases
),
bands AS (
    SELECT model_id, point_no,
        count(*) AS record_count,
        count(*) FILTER (y = 1) AS positive_cases
    FROM banded
    GROUP BY model_id, point_no
)
SELECT model_id, point_no,
    (sum(record_count) OVER so_far)::BIGINT AS cumulative_record_count,
    cumulative_record_count / sum(record_count) OVER whole AS cumulative_population_rate,
    (sum(positive_cases) OVER so_far)::BIGINT AS cumulative_positive_cases,
    cumulative_positive_cases / greatest(sum(positive_cases) OVER whole, 1)
        AS cumulative_capture_rate,
    cumulative_capture_rate / cumulative_population_rate AS cumulative_lift
FROM bands
WINDOW whole AS (PARTITION BY model_id), so_far AS (PARTITION BY model_id ORDER BY point_no)
