-- The scores of validly locked models, flagged at the lock's threshold.
WITH scores AS (
    SELECT DISTINCT *, predicted_probability AS p
    FROM model_scores
    WHERE predicted_probability BETWEEN 0 AND 1
),
valid_locks AS (
    SELECT *
    FROM model_locks
    WHERE status = 'LOCKED_BEFORE_FINAL_TEST' AND NOT test_used_for_selection
        AND operating_threshold BETWEEN 0 AND 1
)
SELECT score_id, model_id, employee_id, snapshot_date, actual_target, predicted_probability,
    operating_threshold, (p >= operating_threshold)::BIGINT AS predicted_class
FROM scores JOIN valid_locks USING (model_id)
