-- Each model's latest usable score per employee.
WITH scores AS (
    SELECT DISTINCT *, predicted_probability AS p
    FROM model_scores
    WHERE predicted_probability BETWEEN 0 AND 1
)
SELECT model_id, employee_id, score_id, scored_at, predicted_probability,
    (p >= 0.125)::BIGINT AS predicted_class
FROM scores
QUALIFY row_number() OVER (
    PARTITION BY model_id, employee_id ORDER BY scored_at DESC, score_id DESC
) = 1
