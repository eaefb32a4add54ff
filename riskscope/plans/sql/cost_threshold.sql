-- Each model's cheapest validation threshold, if a miss costs 5 false alarms and a fifth of the
-- cases can be followed up. A null threshold flags nobody.
WITH cases AS (
    SELECT DISTINCT *, actual_target AS y, predicted_probability AS p
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
        AND snapshot_date BETWEEN '2026-01-01' AND '2026-03-31'
),
totals AS (
    SELECT model_id, count(*) AS row_count, sum(y)::BIGINT AS positives
    FROM cases
    GROUP BY model_id
),
choices AS (
    SELECT DISTINCT model_id, p AS threshold,
        count(*) OVER highest_first AS flagged,
        (sum(y) OVER highest_first)::BIGINT AS hits
    FROM cases
    WINDOW highest_first AS (PARTITION BY model_id ORDER BY p DESC)
    UNION ALL
    SELECT model_id, NULL, 0, 0 FROM totals
)
SELECT model_id, threshold, row_count,
    flagged AS predicted_positive_count,
    coalesce(hits / nullif(flagged, 0), 0) AS "precision",
    coalesce(hits / nullif(positives, 0), 0) AS recall,
    5e0 * (positives - hits) + flagged - hits AS cost,
    5e0 * positives AS cost_of_no_action
FROM choices JOIN totals USING (model_id)
WHERE flagged <= 0.2e0 * row_count
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY cost, flagged) = 1
