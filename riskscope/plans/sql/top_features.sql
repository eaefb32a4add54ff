-- The ten features with the largest mean absolute Shapley value in validation. Each leaf is a game
-- of three players: the slots on its path, padded with players who change nothing.
WITH RECURSIVE people AS (
    SELECT * FROM employee_snapshots
    WHERE snapshot_date BETWEEN '2026-01-01' AND '2026-03-31'
),
numbers AS (
    SELECT employee_id,
        unnest([
            'age', 'tenure_months', 'monthly_salary_annualized', 'overtime_hours_90d',
            'absences_90d', 'performance_score', 'engagement_score', 'manager_changes_12m',
            'months_since_promotion', 'commute_minutes', 'training_hours_12m',
            'remote_work_ratio', 'salary_change_pct_12m', 'internal_moves_24m'
        ]) AS feature,
        unnest([
            age, tenure_months, monthly_salary_annualized, overtime_hours_90d, absences_90d,
            performance_score, engagement_score, manager_changes_12m, months_since_promotion,
            commute_minutes, training_hours_12m, remote_work_ratio, salary_change_pct_12m,
            internal_moves_24m
        ])::DOUBLE AS x
    FROM people
),
texts AS (
    SELECT employee_id,
        unnest(['department', 'job_family', 'job_level', 'location', 'employment_type'])
            AS feature,
        unnest([department, job_family, job_level, location, employment_type]) AS x
    FROM people
),
inputs AS (
    SELECT employee_id, slot, if(isfinite(x), x, fill_value) AS x
    FROM numbers JOIN feature_slots USING (feature)
    UNION ALL
    SELECT employee_id, slot, coalesce((x = category)::DOUBLE, fill_value)
    FROM texts JOIN feature_slots USING (feature)
),
paths AS (
    SELECT tree_no, node_no AS leaf, leaf_value, node_no, cover, -1::BIGINT AS slot,
        '-inf'::DOUBLE AS low, 'inf'::DOUBLE AS high, 1::DOUBLE AS share
    FROM saved_trees
    WHERE left_no = -1
    UNION ALL
    SELECT below.tree_no, leaf, below.leaf_value, above.node_no, above.cover, above.slot,
        if(below.node_no = right_no, split_value, '-inf'),
        if(below.node_no = left_no, split_value, 'inf'),
        below.cover / above.cover
    FROM paths AS below JOIN saved_trees AS above
        ON above.tree_no = below.tree_no AND below.node_no IN (left_no, right_no)
),
conditions AS (
    SELECT tree_no, leaf, leaf_value, slot, max(low) AS low, min(high) AS high,
        product(share) AS z
    FROM paths
    GROUP BY ALL
),
base AS (
    SELECT sum(part) AS base_value
    FROM (SELECT min(leaf_value) * product(z) AS part FROM conditions GROUP BY tree_no, leaf)
),
met AS (
    SELECT employee_id, leaf_value,
        list({'slot': slot, 'z': z, 'o': (x > low AND x <= high)::DOUBLE})
            || [{'slot': -1, 'z': 1, 'o': 1}, {'slot': -1, 'z': 1, 'o': 1}] AS players
    FROM conditions JOIN inputs USING (slot)
    GROUP BY employee_id, tree_no, leaf, leaf_value
),
turns AS (
    SELECT employee_id, leaf_value,
        players[turn + 1] AS own, players[(turn + 1) % 3 + 1] AS a, players[(turn + 2) % 3 + 1] AS b
    FROM met, range(3) AS t(turn)
),
explained AS (
    SELECT employee_id, own.slot AS slot,
        sum(leaf_value * (own.o - own.z)
            * (a.z * b.z / 3 + (a.o * b.z + a.z * b.o) / 6 + a.o * b.o / 3)) AS shap_value
    FROM turns
    WHERE own.slot >= 0
    GROUP BY ALL
),
parts AS (
    SELECT employee_id, feature, shap_value FROM explained JOIN feature_slots USING (slot)
    UNION ALL
    SELECT employee_id, feature, 0 FROM numbers
    UNION ALL
    SELECT employee_id, feature, 0 FROM texts
),
means AS (
    SELECT feature, avg(abs(shap_value)) AS mean_abs_shap, avg(shap_value) AS mean_signed_shap
    FROM (SELECT employee_id, feature, sum(shap_value) AS shap_value FROM parts GROUP BY ALL)
    GROUP BY feature
)
SELECT row_number() OVER (ORDER BY mean_abs_shap DESC, feature) AS rank, *,
    coalesce(mean_abs_shap / nullif(sum(mean_abs_shap) OVER (), 0), 0) AS importance_share
FROM means
QUALIFY rank <= 10
