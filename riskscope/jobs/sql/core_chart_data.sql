-- The points of the six core charts.
WITH cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
        AND snapshot_date BETWEEN '2026-04-01' AND '2026-06-30'
),
balance AS (
    SELECT label, count(attrition_within_90_days) AS row_count
    FROM range(2) AS classes(label) LEFT JOIN employee_snapshots ON attrition_within_90_days = label
    GROUP BY label
),
banded AS (
    SELECT *,
        (row_number() OVER (PARTITION BY model_id ORDER BY p DESC, score_id) - 1)
            * least(10, count(*) OVER (PARTITION BY model_id))
            // count(*) OVER (PARTITION BY model_id) + 1 AS risk_band
    FROM cases
    QUALIFY count(DISTINCT y) OVER (PARTITION BY model_id) = 2
),
levels AS (
    SELECT DISTINCT model_id, p,
        avg(y) OVER falling AS precision_here,
        sum(y) OVER falling / sum(y) OVER whole AS recall,
        sum(1 - y) OVER falling / sum(1 - y) OVER whole AS false_alarms
    FROM banded
    WINDOW whole AS (PARTITION BY model_id), falling AS (PARTITION BY model_id ORDER BY p DESC)
)
SELECT 'target' AS chart, NULL::BIGINT AS model_id, label::DOUBLE AS x, row_count::DOUBLE AS y
FROM balance
UNION ALL
SELECT 'monthly', NULL, strftime(snapshot_date, '%Y%m')::DOUBLE AS month_no, count(*)
FROM employee_snapshots
WHERE snapshot_date <= '2026-06-30'
GROUP BY month_no
UNION ALL
SELECT 'roc', model_id, false_alarms, recall FROM levels
UNION ALL
SELECT DISTINCT 'roc', model_id, 0, 0 FROM levels
UNION ALL
SELECT 'pr', model_id, recall, precision_here FROM levels
UNION ALL
SELECT DISTINCT 'pr', model_id, 0, 1 FROM levels
UNION ALL
SELECT 'confusion', model_id, cell, count(*) FILTER (2 * y + (p >= 0.125)::INT = cell)
FROM banded, range(4) AS cells(cell)
GROUP BY model_id, cell
UNION ALL
SELECT 'deciles', model_id, risk_band, avg(y) FROM banded GROUP BY model_id, risk_band
