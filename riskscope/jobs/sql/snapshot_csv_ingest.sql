-- Each employee's last well-formed and acceptable CSV record.
WITH split_lines AS (
    SELECT line_id, [
        nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
        FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS f
    FROM snapshot_lines
    WHERE line_no > 1 AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){26}')
),
readable AS (
    SELECT *
    FROM split_lines
    WHERE (f[2] IS NULL OR regexp_full_match(f[2], '\d{4}-\d\d-\d\d')
            AND year(try_cast(f[2] AS DATE)) > 0)
        AND list_bool_and([
            x IS NULL OR regexp_full_match(x, '[+-]?\d+') AND try_cast(x AS BIGINT) IS NOT NULL
            FOR x IN list_select(f, [8, 9, 12, 15, 16, 17, 21, 22, 25, 26])
        ])
        AND list_bool_and([
            x IS NULL OR regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(x AS DOUBLE)) IS TRUE
            FOR x IN list_select(f, [10, 11, 13, 14, 18, 19, 20])
        ])
),
typed AS (
    SELECT line_id,
        f[1] AS employee_id,
        try_cast(f[2] AS DATE) AS snapshot_date,
        f[3] AS department,
        f[4] AS job_family,
        f[5] AS job_level,
        f[6] AS location,
        f[7] AS employment_type,
        try_cast(f[8] AS BIGINT) AS age,
        try_cast(f[9] AS BIGINT) AS tenure_months,
        try_cast(f[10] AS DOUBLE) AS monthly_salary_annualized,
        try_cast(f[11] AS DOUBLE) AS overtime_hours_90d,
        try_cast(f[12] AS BIGINT) AS absences_90d,
        try_cast(f[13] AS DOUBLE) AS performance_score,
        try_cast(f[14] AS DOUBLE) AS engagement_score,
        try_cast(f[15] AS BIGINT) AS manager_changes_12m,
        try_cast(f[16] AS BIGINT) AS months_since_promotion,
        try_cast(f[17] AS BIGINT) AS commute_minutes,
        try_cast(f[18] AS DOUBLE) AS training_hours_12m,
        try_cast(f[19] AS DOUBLE) AS remote_work_ratio,
        try_cast(f[20] AS DOUBLE) AS salary_change_pct_12m,
        try_cast(f[21] AS BIGINT) AS internal_moves_24m,
        try_cast(f[22] AS BIGINT) AS attrition_within_90_days,
        f[23] AS termination_date,
        f[24] AS termination_reason,
        try_cast(f[25] AS BIGINT) AS exit_interview_complete,
        try_cast(f[26] AS BIGINT) AS final_pay_indicator
    FROM readable
)
SELECT *
FROM typed
WHERE employee_id IS NOT NULL AND coalesce(attrition_within_90_days, 0) IN (0, 1)
    AND engagement_score BETWEEN 0 AND 100
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY line_id DESC) = 1
