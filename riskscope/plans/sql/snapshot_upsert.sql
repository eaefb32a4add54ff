-- The snapshots after each employee's newest acceptable update.
WITH winners AS (
    SELECT *
    FROM snapshot_updates
    WHERE employee_id IS NOT NULL AND coalesce(attrition_within_90_days, 0) IN (0, 1)
        AND engagement_score BETWEEN 0 AND 100
    QUALIFY row_number() OVER (
        PARTITION BY employee_id ORDER BY updated_at DESC, update_id DESC
    ) = 1
)
SELECT * EXCLUDE (update_id, updated_at), update_id,
    if(employee_id IN (SELECT employee_id FROM employee_snapshots), 'updated', 'inserted')
        AS merge_action
FROM winners
UNION ALL
SELECT *, NULL, 'kept' FROM employee_snapshots ANTI JOIN winners USING (employee_id)
