-- Capture and lift among each model's riskiest 5, 10 and 20 percent.
WITH cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY model_id ORDER BY p DESC, score_id) AS place,
        count(*) OVER (PARTITION BY model_id) AS all_rows,
        sum(y) OVER (PARTITION BY model_id) AS all_positives
    FROM cases
)
SELECT model_id, share AS requested_top_percentage,
    count(*) AS record_count,
    count(*) / all_rows AS actual_population_rate,
    count(*) FILTER (y = 1) AS positive_cases,
    positive_cases / greatest(all_positives, 1) AS positive_capture_rate,
    avg(y) AS observed_positive_rate,
    avg(p) AS average_predicted_probability,
    positive_capture_rate / actual_population_rate AS lift
FROM ranked, (SELECT unnest([0.05, 0.1, 0.2])::DOUBLE AS share)
WHERE place <= greatest(ceil(all_rows * share), 1)
GROUP BY model_id, share, all_rows, all_positives
