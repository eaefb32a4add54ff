-- Three flagged shares per model and group, with Wilson bounds and a z-test against the rest.
WITH cases AS (
    SELECT *, actual_target AS y, (predicted_probability >= 0.125)::INT AS flag
    FROM model_scores
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
    QUALIFY row_number() OVER (
        PARTITION BY model_id, employee_id ORDER BY scored_at DESC, score_id DESC
    ) = 1
),
members AS (
    SELECT model_id, y, flag,
        unnest(['department', 'job_family', 'job_level', 'location', 'employment_type'])
            AS group_column,
        unnest([department, job_family, job_level, location, employment_type]) AS group_value
    FROM cases LEFT JOIN employee_snapshots USING (employee_id)
),
measured AS (
    SELECT *,
        unnest(['predicted_positive_rate', if(y = 1, 'recall', 'false_positive_rate')]) AS metric
    FROM members
),
rates AS (
    SELECT model_id, group_column, group_value, metric,
        count(*) AS n,
        avg(flag) AS rate,
        nullif(sum(count(*)) OVER everyone - count(*), 0) AS rest,
        sum(sum(flag)) OVER everyone - sum(flag) AS rest_flagged,
        sum(sum(flag)) OVER everyone / sum(count(*)) OVER everyone AS pooled,
        max(count(*)) OVER (PARTITION BY model_id, group_column, group_value) AS group_size
    FROM measured
    GROUP BY model_id, group_column, group_value, metric
    WINDOW everyone AS (PARTITION BY model_id, group_column, metric)
),
bounded AS (
    SELECT *,
        1.96e0 ^ 2 / n AS pull,
        (rate + pull / 2) / (1 + pull) AS centre,
        1.96e0 * sqrt((rate * (1 - rate) + pull / 4) / n) / (1 + pull) AS margin
    FROM rates
    WHERE group_size >= 50
)
SELECT model_id, group_column, group_value, metric, n AS case_count, rate,
    centre - margin AS lower_bound,
    centre + margin AS upper_bound,
    rest_flagged / rest AS rest_rate,
    (rate - rest_rate) / nullif(sqrt(pooled * (1 - pooled) * (1 / n + 1 / rest)), 0) AS z_score
FROM bounded
