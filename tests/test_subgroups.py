"""Tests for subgroup metrics and representative prediction errors."""

import pytest

from riskscope.operators import predictions, subgroups
from tests.support import column, records, scored_frame


@pytest.fixture
def scored(spark):
    return scored_frame(
        spark,
        [0, 0, 1, 1, 0, 1, 0, 1],
        [0.1, 0.2, 0.8, 0.9, 0.6, 0.4, 0.3, 0.6],
        department=["A"] * 4 + [None] * 4,
        location=["X", "Y", "Y", "Y", "X", "Y", "X", "Y"],
    )


def test_groups_each_column_independently_and_keeps_null_group(scored):
    result = subgroups.subgroup_metrics(
        scored, ["department", "location"], 0.5, minimum_size=3
    )
    cols = ["group_value", "record_count", "recall", "roc_auc", "false_negative_rate"]
    assert [
        [row[name] for name in cols]
        for row in records(result, *subgroups.SUBGROUP_KEYS)
    ] == [
        [None, 4, 0.5, 0.625, 0.5],
        ["A", 4, 1.0, 1.0, 0.0],
        ["X", 3, 0.0, None, None],
        ["Y", 5, 0.75, 1.0, 0.25],
    ]


def test_excludes_small_groups_and_preserves_columns(scored):
    result = subgroups.subgroup_metrics(scored, ["location"], 0.5, minimum_size=6)
    assert result.isEmpty() and result.columns == [
        *subgroups.SUBGROUP_KEYS,
        *subgroups.SUBGROUP_METRIC_COLUMNS,
    ]


def test_best_and_worst_subgroups_and_recall_ranking(scored):
    rates = subgroups.subgroup_rates(
        scored, ["department", "location"], 0.5, minimum_size=1
    )
    groups = column(
        subgroups.best_and_worst_subgroups(rates, length=1), "group_value", "list_name"
    )
    assert groups == [None, "A", "X"]
    assert column(subgroups.rank_subgroups(rates), "group_label", "recall_rank") == [
        "location: X",
        "department: (missing)",
        "location: Y",
        "department: A",
    ]


def test_overall_calibration_error_includes_small_groups(scored):
    rows = subgroups.subgroup_calibration(
        scored, "id", ["location"], minimum_size=4
    ).collect()
    assert [row.group_value for row in rows] == ["Y"]
    assert rows[0].calibration_error == pytest.approx((0.2 + 0.2 + 0.1 + 0.6 + 0.4) / 5)
    assert rows[0].overall_calibration_error == pytest.approx(2.5 / 8)


def test_error_categories_and_representative_errors(spark):
    scored = scored_frame(spark, [0, 0, 1, 1, 0], [0.1, 0.8, 0.2, 0.9, 0.5])
    errors = predictions.with_errors(scored, 0.5)
    assert column(errors, "error_category", "id") == [
        "TRUE_NEGATIVE",
        "FALSE_POSITIVE",
        "FALSE_NEGATIVE",
        "TRUE_POSITIVE",
        "FALSE_POSITIVE",
    ]
    examples = predictions.representative_errors(errors, "id", length=1)
    assert {row.list_name: row.id for row in examples.collect()} == {
        "high_confidence_false_positives": 1,
        "high_confidence_false_negatives": 2,
        "boundary_errors": 4,
    }
