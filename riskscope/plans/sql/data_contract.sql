-- Violations of each snapshot rule in the table and in its update feed.
WITH required AS (
    SELECT unnest([
        'employee_id', 'snapshot_date', 'attrition_within_90_days', 'department',
        'job_family', 'job_level', 'location', 'engagement_score', 'tenure_months'
    ]) AS column_name
),
counted AS (
    SELECT 'employee_snapshots' AS source_table, [
        (SELECT count(*) FROM required ANTI JOIN (DESCRIBE employee_snapshots) USING (column_name)),
        (count(*) = 0)::BIGINT,
        count(*) - count(DISTINCT [employee_id]),
        count(*) FILTER (attrition_within_90_days NOT IN (0, 1)),
        count(*) FILTER ((engagement_score BETWEEN 0 AND 100) IS NOT TRUE)
    ] AS counts
    FROM employee_snapshots
    UNION ALL
    SELECT 'snapshot_updates' AS source_table, [
        (SELECT count(*) FROM required ANTI JOIN (DESCRIBE snapshot_updates) USING (column_name)),
        (count(*) = 0)::BIGINT,
        count(*) - count(DISTINCT [employee_id]),
        count(*) FILTER (attrition_within_90_days NOT IN (0, 1)),
        count(*) FILTER ((engagement_score BETWEEN 0 AND 100) IS NOT TRUE)
    ] AS counts
    FROM snapshot_updates
),
listed AS (
    SELECT source_table, unnest(range(1, 6)) AS rule_no,
        unnest(['required_columns', 'non_empty', 'unique_id', 'binary_target', 'engagement_range'])
            AS rule,
        unnest(counts) AS violations
    FROM counted
)
SELECT *, violations = 0 AS passed,
    rule_no IS NOT DISTINCT FROM
        min(rule_no) FILTER (violations > 0) OVER (PARTITION BY source_table) AS first_failure
FROM listed
