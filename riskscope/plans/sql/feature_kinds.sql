-- Each column or policy entry with its kind, gaps and number of values.
WITH table_columns AS (
    SELECT column_name, column_type, row_number() OVER () AS column_no
    FROM (DESCRIBE employee_snapshots)
),
cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM employee_snapshots)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
cleaned AS (
    SELECT *,
        CASE
            WHEN column_type <> 'DOUBLE' THEN cell
            WHEN cell = '-0.0' THEN '0.0'
            WHEN isfinite(cell::DOUBLE) THEN cell
        END AS value
    FROM cells JOIN table_columns USING (column_name)
),
counted AS (
    SELECT column_name, table_columns.column_no, column_type,
        count(cleaned.column_no) - count(value) AS missing_rows,
        count(DISTINCT value) AS distinct_values
    FROM table_columns LEFT JOIN cleaned USING (column_name, column_type)
    GROUP BY ALL
)
SELECT column_name, column_no, policy,
    CASE
        WHEN column_no IS NULL THEN 'absent'
        WHEN column_name IN (
            'employee_id', 'snapshot_date', 'attrition_within_90_days',
            'termination_date', 'termination_reason', 'exit_interview_complete',
            'final_pay_indicator'
        ) THEN 'excluded'
        WHEN column_type = 'VARCHAR' THEN 'categorical'
        ELSE 'numeric'
    END AS kind,
    missing_rows, distinct_values
FROM counted FULL JOIN feature_policy USING (column_name)
