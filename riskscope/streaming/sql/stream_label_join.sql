-- Unlabelled scores paired with their employee's outcomes of the next 120 days.
WITH waiting AS (
    SELECT DISTINCT *, predicted_probability AS p
    FROM model_scores
    WHERE predicted_probability BETWEEN 0 AND 1 AND actual_target IS NULL
),
outcomes AS (
    SELECT DISTINCT update_id, updated_at, employee_id, attrition_within_90_days AS y
    FROM snapshot_updates
    WHERE attrition_within_90_days IN (0, 1)
)
SELECT score_id, update_id, model_id, employee_id, predicted_probability, y AS actual_target,
    if((p >= 0.125) = (y = 1), 'TRUE_', 'FALSE_') || if(p >= 0.125, 'POSITIVE', 'NEGATIVE')
        AS error_category
FROM waiting JOIN outcomes USING (employee_id)
WHERE updated_at BETWEEN scored_at AND scored_at + INTERVAL 120 DAY
