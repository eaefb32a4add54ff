"""Test queries on small datasets against hand-calculated expected values."""

import math
from dataclasses import replace
from datetime import date, datetime

import pytest
from pytest import approx

from riskscope import catalog
from riskscope.schema import TARGET
from riskscope.settings import DEFAULTS
from tests.support import (
    NAN,
    TEST_DAY,
    TRAIN_DAY,
    VALIDATION_DAY,
    lock,
    score_log_row,
    snapshot,
    update,
    write_table,
)

JOBS = catalog.jobs()
JULY_1 = datetime(2026, 7, 1)
JULY_2 = datetime(2026, 7, 2)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    employee_columns = (
        "employee_id",
        "snapshot_date",
        "department",
        "age",
        TARGET,
        "termination_reason",
    )
    employees = [
        ("E1", TRAIN_DAY, "Sales", 20, 1, "moved"),
        ("E2", TRAIN_DAY, "Sales", 30, 0, None),
        ("E3", date(2025, 12, 31), "", 30, 1, "retired"),
        ("E4", VALIDATION_DAY, "sales", 50, 0, None),
        ("E5", date(2026, 6, 30), "Sales", None, 1, None),
        ("E6", None, None, 50, None, None),
    ]
    validation_rows = [
        score_log_row(1, 1, 0.8),
        score_log_row(2, 0, 0.45),
        score_log_row(3, 1, 0.35),
        score_log_row(4, 0, 0.1),
    ]
    test_samples = [(5, 1, 0.11), (6, 0, 0.6), (7, None, 0.5)]
    score_rows = [
        *validation_rows,
        validation_rows[0],
        *(
            score_log_row(*sample, snapshot_date=TEST_DAY, scored_at=JULY_2)
            for sample in test_samples
        ),
        score_log_row(11, 1, 0.3, model_id=2, employee_id="E1", scored_at=JULY_2),
        score_log_row(12, 1, 0.9, model_id=2, employee_id="E1"),
        score_log_row(13, 0, 0.3, model_id=2, employee_id="E2"),
        score_log_row(14, 9, NAN, model_id=2, employee_id="E2", scored_at=JULY_2),
    ]
    updates = [
        update(1, "E7", day=2, snapshot_date=TEST_DAY, **{TARGET: 1}),
        update(2, "E7", snapshot_date=TEST_DAY, **{TARGET: 0}),
        *[update(3, None, engagement_score=NAN)] * 2,
        update(4, "E2", snapshot_date=VALIDATION_DAY, **{TARGET: 2}),
    ]
    slots = [
        ("age", "", 30.0),
        ("department", "Sales", 1.0),
        ("department", "sales", 0.0),
    ]
    nodes = [(0, 1, 2, 0, 25.0, 4, 0.0), (1, -1, -1, -1, 0.0, 1, 0.0)]
    nodes.append((2, -1, -1, -1, 0.0, 3, -math.log(3)))
    node_columns = "node_no left_no right_no slot split_value cover leaf_value".split()
    tables = {
        "employee_snapshots": [
            snapshot(**dict(zip(employee_columns, employee))) for employee in employees
        ],
        "model_scores": score_rows,
        "snapshot_updates": updates,
        "model_locks": [lock(1, operating_threshold=0.45), lock(2, status="DRAFT")],
        "model_registry": [
            {"model_id": n, "study": "s", "family": "forest"} for n in (1, 2, 3)
        ],
        "feature_policy": [
            {"column_name": name, "policy": "ALLOWED"} for name in ("age", "badge")
        ],
        "feature_slots": [
            dict(zip(("feature", "category", "fill_value"), slot), slot=slot_index)
            for slot_index, slot in enumerate(slots)
        ],
        "saved_trees": [dict(zip(node_columns, node), tree_no=0) for node in nodes],
        "slot_attributions": [
            {"score_id": n, "model_id": 1, "slot_values": [n / 4, 1.0, -2.0]}
            for n in (1, 2, 4, 5)
        ],
    }
    data_path = tmp_path_factory.mktemp("worked")
    for name, rows in tables.items():
        write_table(data_path, name, rows)
    return str(data_path)


# Query name -> (filter condition, columns to select and sort by, expected rows in sorted order).
EXPECTED = {
    "holdout_gap": (
        "true",
        "model_id metric threshold validation_value test_value gap",
        [
            (1, "brier_score", 0.3, 0.16875, 0.57605, 0.4073),
            (1, "f1", 0.3, 0.8, 0, -0.8),
            (1, "pr_auc", 0.3, 5 / 6, 0.5, -1 / 3),
            (1, "precision", 0.3, 2 / 3, 0, -2 / 3),
            (1, "recall", 0.3, 1, 0, -1),
            (1, "roc_auc", 0.3, 0.75, 0, -0.75),
        ],
    ),
    "model_comparison": (
        "true",
        "model_id row_count roc_auc pr_auc brier_score max_probability",
        [(1, 2, 1, 1, 0.12125, 0.8), (2, 2, 0.5, 0.5, 0.29, 0.3)],
    ),
    "leakage_screen": (
        "rank <= 5",
        "rank column_name policy row_count roc_auc strength",
        [
            (1, "termination_reason", None, 3, 1, 1),
            (2, "age", "ALLOWED", 3, 0.25, 0.75),
            (3, "engagement_score", None, 3, 0.5, 0.5),
            (4, "termination_date", None, 3, 0.5, 0.5),
            (5, "absences_90d", None, 0, None, None),
        ],
    ),
    "feature_kinds": (
        "column_name IN ('age', 'badge', 'department', 'snapshot_date')",
        "column_name column_no policy kind missing_rows distinct_values",
        [
            ("age", 8, "ALLOWED", "numeric", 1, 3),
            ("badge", None, "ALLOWED", "absent", None, None),
            ("department", 3, None, "categorical", 1, 3),
            ("snapshot_date", 2, None, "excluded", 1, 4),
        ],
    ),
    "category_counts": (
        "true",
        "rank category row_count train_rows",
        [(1, "Sales", 3, 2), (2, "", 1, 1), (3, "sales", 1, 0)],
    ),
    "monthly_split_counts": (
        "true",
        "month_start split row_count positive_cases",
        [
            (None, "unassigned", 1, 0),
            (TRAIN_DAY, "train", 2, 1),
            (date(2025, 12, 1), "train", 1, 1),
            (VALIDATION_DAY, "validation", 1, 0),
            (date(2026, 6, 1), "test", 1, 1),
        ],
    ),
    "split_separation": (
        "true",
        "earlier_split later_split gap_days separated covers_horizon",
        [
            ("train", "validation", 32, True, False),
            ("validation", "test", 149, True, True),
        ],
    ),
    "score_distribution": (
        "model_id = 1",
        "row_count p0 p25 p50 p75 p90 p100 mean_positive_score mean_negative_score",
        [(6, 0.1, 0.17, 0.4, 0.5625, 0.7, 0.8, 0.42, 1.15 / 3)],
    ),
    "score_by_class": (
        "true",
        "split row_count mean_positive_score mean_negative_score",
        [
            ("test", 1, 0.25, None),
            ("train", 3, 0.375, 0.25),
            ("validation", 1, None, 0.25),
        ],
    ),
    "subgroup_intersections": (
        "model_id = 1 AND first_column = 'department' AND second_column = 'location'",
        "first_value second_value record_count positive_cases precision recall false_positive_rate",
        [("Sales", None, 3, 2, 0.5, 0.5, 1)],
    ),
    "exemplar_explanations": (
        "local_rank = 1",
        "example_type example_rank score_id feature shap_value",
        [
            ("HIGHEST_RISK", 1, 1, "department", -1),
            ("HIGHEST_RISK", 2, 2, "department", -1),
            ("HIGH_CONFIDENCE_FALSE_NEGATIVE", 1, 5, "age", 1.25),
            ("HIGH_CONFIDENCE_FALSE_POSITIVE", 1, 2, "department", -1),
        ],
    ),
    "label_backfill": (
        "score_id IN (1, 7, 14)",
        "score_id actual_target label_source update_id",
        [(1, 1, "log", None), (7, 1, "update", 1), (14, None, "none", None)],
    ),
    "stream_current_scores": (
        "model_id = 2 OR employee_id = 'E4'",
        "model_id employee_id score_id predicted_probability predicted_class",
        [(1, "E4", 4, 0.1, 0), (2, "E1", 11, 0.3, 1), (2, "E2", 13, 0.3, 1)],
    ),
    "stream_error_summary": (
        "true",
        "score_day row_count true_positive false_positive true_negative false_negative error_count",
        [(JULY_1.date(), 4, 1, 1, 1, 1, 2), (JULY_2.date(), 2, 0, 1, 0, 1, 2)],
    ),
    "stream_contract_monitor": (
        "true",
        "update_day delivered_rows distinct_updates missing_id bad_target bad_engagement "
        "accepted_updates",
        [(JULY_1.date(), 4, 3, 1, 1, 1, 1), (JULY_2.date(), 1, 1, 0, 0, 0, 1)],
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_values(spark, data_dir, name):
    condition, columns, expected = EXPECTED[name]
    subgroup_kwargs = {"settings": replace(DEFAULTS, minimum_group_size=2)}
    result_df = JOBS[name](
        spark, data_dir, **(subgroup_kwargs if name.startswith("subgroup") else {})
    )
    actual = (
        result_df.where(condition)
        .select(*columns.split())
        .orderBy(*columns.split())
        .collect()
    )
    assert list(map(tuple, actual)) == [approx(row) for row in expected]


@pytest.mark.parametrize("name", ["roc_auc_interval", "subgroup_disparity"])
def test_repeated_scores_per_employee_do_not_change_results(spark, tmp_path, name):
    employees = [snapshot(f"E{n}", department="AB"[n % 2]) for n in range(100)]
    samples = [(f"E{n}", int(n % 3 == 0), (n * 7 % 20) / 50) for n in range(100)]
    results = []
    for repeats in (1, 25):
        score_rows = [
            score_log_row(n, *sample, employee_id=employee_id)
            for n, (employee_id, *sample) in enumerate(samples * repeats)
        ]
        write_table(tmp_path / str(repeats), "employee_snapshots", employees)
        result_df = JOBS[name](
            spark, write_table(tmp_path / str(repeats), "model_scores", score_rows)
        )
        results.append(result_df.orderBy(*result_df.columns).collect())
    assert results[0] and results[1] == [approx(row) for row in results[0]]
