-- One reproducibility record per validly locked model.
WITH cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
        AND snapshot_date BETWEEN '2026-01-01' AND '2026-06-30'
),
dated AS (
    SELECT *, quarter(snapshot_date) AS period FROM cases
),
ranked AS (
    SELECT *,
        (sum(1 - y) OVER (PARTITION BY model_id, period ORDER BY p)
            - sum(1 - y) OVER (PARTITION BY model_id, period, p) / 2)
            / nullif(sum(1 - y) OVER (PARTITION BY model_id, period), 0) AS negatives_beaten
    FROM dated
),
valid_locks AS (
    SELECT *
    FROM model_locks
    WHERE status = 'LOCKED_BEFORE_FINAL_TEST' AND NOT test_used_for_selection
        AND operating_threshold BETWEEN 0 AND 1
),
table_columns AS (
    SELECT column_name, column_type, row_number() OVER () AS column_no
    FROM (DESCRIBE employee_snapshots)
),
allowed AS (
    SELECT coalesce(list(column_name ORDER BY column_no), []) AS feature_list
    FROM table_columns JOIN feature_policy USING (column_name)
    WHERE policy = 'ALLOWED'
)
SELECT model_id, model_label, study, family, settings, operating_threshold, threshold_selected_on,
    feature_list,
    min(snapshot_date) FILTER (period = 1) AS validation_start,
    max(snapshot_date) FILTER (period = 1) AS validation_end,
    count(*) FILTER (period = 1) AS validation_rows,
    min(snapshot_date) FILTER (period = 2) AS test_start,
    max(snapshot_date) FILTER (period = 2) AS test_end,
    count(*) FILTER (period = 2) AS test_rows,
    avg(negatives_beaten) FILTER (period = 2 AND y = 1) AS test_roc_auc,
    avg((p - y) ^ 2) FILTER (period = 2) AS test_brier_score,
    2 * sum(y * (p >= operating_threshold)::INT) FILTER (period = 2)
        / greatest(sum(y + (p >= operating_threshold)::INT) FILTER (period = 2), 1) AS test_f1
FROM valid_locks LEFT JOIN model_registry USING (model_id) LEFT JOIN ranked USING (model_id),
    allowed
GROUP BY ALL
