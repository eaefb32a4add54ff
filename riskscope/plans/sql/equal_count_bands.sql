-- Each score's rank, decile and calibration bin within its model.
WITH scores AS (
    SELECT DISTINCT *, predicted_probability AS p
    FROM model_scores
    WHERE predicted_probability BETWEEN 0 AND 1
)
SELECT score_id, model_id,
    row_number() OVER (PARTITION BY model_id ORDER BY p DESC, score_id) AS risk_rank,
    (row_number() OVER (PARTITION BY model_id ORDER BY p DESC, score_id) - 1)
        * least(10, count(*) OVER (PARTITION BY model_id))
        // count(*) OVER (PARTITION BY model_id) + 1 AS risk_band,
    (row_number() OVER (PARTITION BY model_id ORDER BY p, score_id) - 1)
        * least(10, count(*) OVER (PARTITION BY model_id))
        // count(*) OVER (PARTITION BY model_id) + 1 AS calibration_bin
FROM scores
