"""Tests for threshold sweeps, threshold selection and model selection."""

import pytest

from riskscope.errors import SettingsError
from riskscope.operators import thresholds
from riskscope.sources.local import local_frame
from tests.support import NAN, column, records, scored_frame


@pytest.fixture
def scored(spark):
    return scored_frame(spark, [0, 0, 1, 1], [0.1, 0.4, 0.6, 0.9])


def test_higher_threshold_reduces_predicted_positives_and_recall(scored):
    sweep_rows = records(
        thresholds.sweep_thresholds(scored, [0.8, 0.3, 0.6, 0.95]), "threshold"
    )
    assert [row["predicted_positive_count"] for row in sweep_rows] == [3, 2, 1, 0]
    assert [row["recall"] for row in sweep_rows] == [1, 1, 0.5, 0]
    assert {row["row_count"] for row in sweep_rows} == {4}


def test_sweep_preserves_duplicate_thresholds(scored):
    assert column(thresholds.sweep_thresholds(scored, [0.5, 0.5]), "true_positive") == [
        2,
        2,
    ]


@pytest.mark.parametrize("grid", [[], [0.5, 1.2], [NAN]])
def test_invalid_grid_raises_settings_error(scored, grid):
    with pytest.raises(SettingsError):
        thresholds.sweep_thresholds(scored, grid)


def test_best_threshold_maximizes_f1(scored):
    grid_best = thresholds.best_threshold(
        thresholds.sweep_thresholds(scored, [0.3, 0.5, 0.8])
    ).first()
    overall_best = thresholds.best_threshold(
        thresholds.sweep_distinct_scores(scored)
    ).first()
    assert (grid_best.threshold, grid_best.f1) == (0.5, 1.0)
    assert (overall_best.threshold, overall_best.f1, overall_best.thresholds_tried) == (
        0.6,
        1.0,
        4,
    )


def test_ties_break_by_precision_then_recall_then_higher_threshold(spark):
    rows = [
        ("precision", 0.1, 0.25, 0.4, 0.3),
        ("precision", 0.2, 0.2, 0.5, 0.3),
        ("recall", 0.1, 0.2, 0.6, 0.3),
        ("recall", 0.2, 0.2, 0.5, 0.3),
        ("threshold", 0.1, 0.2, 0.5, 0.3),
        ("threshold", 0.2, 0.2, 0.5, 0.3),
    ]
    schema = "tie string, threshold double, precision double, recall double, f1 double"
    best_df = thresholds.best_threshold(local_frame(spark, rows, schema), ["tie"])
    assert column(best_df, "threshold", "tie") == [0.1, 0.1, 0.2]
    assert thresholds.best_threshold(local_frame(spark, [], schema)).isEmpty()


def test_best_model_requires_strictly_higher_f1_for_boosting_and_excludes_forest(spark):
    rows = [
        ("tie", 1, "boosting", 0.3),
        ("tie", 3, "logistic", 0.3),
        ("tie", 2, "logistic", 0.3),
        ("win", 4, "logistic", 0.3),
        ("win", 5, "boosting", 0.31),
        ("win", 6, "forest", 0.9),
    ]
    candidates_df = local_frame(
        spark, rows, "study string, id long, family string, f1 double"
    )
    best_rows = records(
        thresholds.best_model(candidates_df, "family", "id", ["study"]), "study"
    )
    assert [(row["id"], row["candidate_count"]) for row in best_rows] == [
        (2, 3),
        (5, 2),
    ]


@pytest.mark.parametrize(
    "miss_cost, capacity, threshold, cost",
    [(5, 1.0, 0.4, 2), (5, 0.5, 0.8, 6), (1, 1.0, None, 2), (5, 0.1, None, 10)],
)
def test_min_cost_threshold_respects_capacity(
    spark, miss_cost, capacity, threshold, cost
):
    scored_df = scored_frame(spark, [0, 1, 0, 1, 0], [0.9, 0.8, 0.6, 0.4, 0.1])
    sweep_df = thresholds.sweep_distinct_scores(scored_df)
    best_row = thresholds.min_cost_threshold(sweep_df, miss_cost, capacity).first()
    assert (best_row.threshold, best_row.cost, best_row.row_count) == (
        threshold,
        cost,
        5,
    )
