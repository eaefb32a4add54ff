-- Every employee scored with the training share of leavers.
WITH fitted AS (
    SELECT avg(attrition_within_90_days) AS predicted_probability
    FROM employee_snapshots
    WHERE snapshot_date <= '2025-12-31' AND attrition_within_90_days IN (0, 1)
)
SELECT employee_id, snapshot_date, attrition_within_90_days AS actual_target, predicted_probability
FROM employee_snapshots, fitted
