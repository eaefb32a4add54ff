-- The snapshots without anything that a model must not see.
SELECT * EXCLUDE (
    employee_id, snapshot_date, attrition_within_90_days, termination_date,
    termination_reason, exit_interview_complete, final_pay_indicator
)
FROM employee_snapshots
