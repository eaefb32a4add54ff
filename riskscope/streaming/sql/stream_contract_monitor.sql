-- Deliveries, distinct updates and rule violations per day.
SELECT updated_at::DATE AS update_day,
    count(*) AS delivered_rows,
    count(DISTINCT update_id) AS distinct_updates,
    count(DISTINCT update_id) FILTER (employee_id IS NULL) AS missing_id,
    count(DISTINCT update_id) FILTER (attrition_within_90_days NOT IN (0, 1)) AS bad_target,
    count(DISTINCT update_id) FILTER ((engagement_score BETWEEN 0 AND 100) IS NOT TRUE)
        AS bad_engagement,
    count(DISTINCT update_id) FILTER (
        employee_id IS NOT NULL AND coalesce(attrition_within_90_days, 0) IN (0, 1)
        AND engagement_score BETWEEN 0 AND 100
    ) AS accepted_updates
FROM snapshot_updates
GROUP BY ALL
