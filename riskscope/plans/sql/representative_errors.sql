-- Each model's most confident and narrowest mistakes.
WITH cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
        AND (predicted_probability >= 0.125) <> (actual_target = 1)
),
listed AS (
    SELECT *, 'boundary_errors' AS list_name, abs(p - 0.125) AS sort_key FROM cases
    UNION ALL
    SELECT *, 'high_confidence_false_positives', -p FROM cases WHERE y = 0
    UNION ALL
    SELECT *, 'high_confidence_false_negatives', p FROM cases WHERE y = 1
)
SELECT model_id, list_name,
    row_number() OVER (PARTITION BY model_id, list_name ORDER BY sort_key, score_id) AS rank,
    score_id, employee_id, predicted_probability, abs(p - 0.125) AS distance_from_threshold,
    if(y = 0, 'FALSE_POSITIVE', 'FALSE_NEGATIVE') AS error_category
FROM listed
QUALIFY rank <= 5
