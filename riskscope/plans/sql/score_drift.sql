-- The population stability index of each model's scores in each month after validation.
WITH scores AS (
    SELECT DISTINCT *, predicted_probability AS p,
        if(snapshot_date > '2026-03-31', date_trunc('month', snapshot_date)::DATE, NULL) AS later
    FROM model_scores
    WHERE predicted_probability BETWEEN 0 AND 1 AND snapshot_date >= '2026-01-01'
),
placed AS (
    SELECT *,
        count(*) FILTER (later IS NULL) OVER (
            PARTITION BY model_id ORDER BY p RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
        ) AS below,
        count(*) FILTER (later IS NULL) OVER (PARTITION BY model_id, p) AS tied,
        count(*) FILTER (later IS NULL) OVER (PARTITION BY model_id) AS known
    FROM scores
),
months AS (
    SELECT DISTINCT model_id, later AS month_start FROM scores WHERE later IS NOT NULL
),
counted AS (
    SELECT model_id, month_start, least(below * 10 // known, 9) AS bin, tied * 10 >= known AS alone,
        count(*) - count(later) AS a,
        count(later) AS b,
        sum(p) FILTER (later IS NULL) AS a_scores,
        sum(p) FILTER (later IS NOT NULL) AS b_scores
    FROM placed JOIN months USING (model_id)
    WHERE known > 0 AND coalesce(later, month_start) = month_start
    GROUP BY ALL
),
shares AS (
    SELECT *,
        (a + 0.5e0) / sum(a + 0.5e0) OVER (PARTITION BY model_id, month_start) AS p,
        (b + 0.5e0) / sum(b + 0.5e0) OVER (PARTITION BY model_id, month_start) AS q
    FROM counted
)
SELECT model_id, month_start,
    sum(a)::BIGINT AS baseline_rows,
    sum(b)::BIGINT AS row_count,
    sum((q - p) * ln(q / p)) AS stability_index,
    sum(a_scores) / sum(a) AS baseline_mean_score,
    sum(b_scores) / sum(b) AS mean_score
FROM shares
GROUP BY model_id, month_start
