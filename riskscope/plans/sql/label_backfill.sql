-- Each logged score with its own label or else the newest one from the update feed.
WITH logged AS (
    SELECT DISTINCT *, if(actual_target IN (0, 1), actual_target, NULL) AS own_label
    FROM model_scores
),
outcomes AS (
    SELECT employee_id, snapshot_date, update_id, attrition_within_90_days AS outcome
    FROM snapshot_updates
    WHERE attrition_within_90_days IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, snapshot_date ORDER BY updated_at DESC, update_id DESC
    ) = 1
)
SELECT score_id, model_id, logged.employee_id, coalesce(own_label, outcome) AS actual_target,
    CASE WHEN own_label IS NOT NULL THEN 'log' WHEN outcome IS NOT NULL THEN 'update' ELSE 'none' END
        AS label_source,
    update_id
FROM logged LEFT JOIN outcomes
    ON outcomes.employee_id = if(own_label IS NULL, logged.employee_id, NULL)
    AND outcomes.snapshot_date = logged.snapshot_date
