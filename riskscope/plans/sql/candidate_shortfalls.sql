-- Each candidate's validation ROC-AUC against its study's best, with DeLong's paired error.
WITH latest AS (
    SELECT model_id, study, employee_id, actual_target AS y, predicted_probability AS p
    FROM model_scores JOIN model_registry USING (model_id)
    WHERE actual_target IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
        AND snapshot_date BETWEEN '2026-01-01' AND '2026-03-31'
    QUALIFY row_number() OVER (
        PARTITION BY model_id, employee_id ORDER BY scored_at DESC, score_id DESC
    ) = 1
),
shared AS (
    SELECT *
    FROM latest
    QUALIFY count(*) OVER (PARTITION BY study, employee_id, y)
        = count(DISTINCT model_id) OVER (PARTITION BY study)
),
placed AS (
    SELECT *,
        if(y = 1,
            sum(1 - y) OVER (PARTITION BY model_id ORDER BY p) - sum(1 - y) OVER tied / 2,
            sum(y) OVER (PARTITION BY model_id ORDER BY p DESC) - sum(y) OVER tied / 2) AS wins,
        nullif(if(y = 1, sum(1 - y) OVER whole, sum(y) OVER whole), 0) AS opponents
    FROM shared
    WINDOW whole AS (PARTITION BY model_id), tied AS (PARTITION BY model_id, p)
),
leaders AS (
    SELECT model_id
    FROM placed
    GROUP BY study, model_id
    QUALIFY row_number() OVER (PARTITION BY study ORDER BY sum(wins) DESC, model_id) = 1
),
of_leader AS (
    SELECT study, employee_id, model_id AS leader_id, wins AS leader_wins
    FROM placed JOIN leaders USING (model_id)
)
SELECT study, model_id, leader_id,
    count(*) AS row_count,
    avg(wins / opponents) FILTER (y = 1) AS roc_auc,
    avg((leader_wins - wins) / opponents) FILTER (y = 1) AS shortfall,
    sqrt(
        var_samp((leader_wins - wins) / opponents) FILTER (y = 1) / sum(y)
        + var_samp((leader_wins - wins) / opponents) FILTER (y = 0) / sum(1 - y)
    ) AS standard_error,
    shortfall / nullif(standard_error, 0) AS z_score
FROM placed JOIN of_leader USING (study, employee_id)
GROUP BY study, model_id, leader_id
HAVING sum(y) > 1 AND sum(1 - y) > 1
