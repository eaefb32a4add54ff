"""Check metrics and curves against hand-computed cases and reference implementations."""

import random

import numpy as np
import pytest
from pytest import approx

from riskscope.errors import SettingsError
from riskscope.operators import curves, metrics
from tests.support import (
    NAN,
    pairwise_auc,
    records,
    scored_frame,
    reference_average_precision,
)


def test_perfect_classifier_metrics(spark):
    record = metrics.evaluate(
        scored_frame(spark, [0, 0, 1, 1], [0.1, 0.2, 0.8, 0.9]), 0.5
    ).first()
    assert [
        record[name] for name in ("roc_auc", "pr_auc", "precision", "recall", "f1")
    ] == [1] * 5
    assert record.brier_score == approx(0.025)
    assert (record.true_negative, record.true_positive, record.error_count) == (2, 2, 0)


@pytest.mark.parametrize(
    "threshold, flagged, precision, recall",
    [(0.85, 1, 1.0, 0.5), (0.8, 2, 1.0, 1.0), (1.0, 0, 0.0, 0.0), (0.0, 4, 0.5, 1.0)],
)
def test_threshold_is_inclusive(spark, threshold, flagged, precision, recall):
    scored_df = scored_frame(spark, [0, 0, 1, 1], [0.1, 0.2, 0.8, 0.9])
    rates = metrics.threshold_metrics(scored_df, threshold).first()
    assert rates.predicted_positive_count == flagged
    assert (rates.precision, rates.recall) == (precision, recall)


@pytest.mark.parametrize("threshold", [-0.1, 1.1, NAN])
def test_threshold_must_be_a_probability(spark, threshold):
    with pytest.raises(SettingsError, match="between 0 and 1"):
        metrics.evaluate(scored_frame(spark, [0, 1], [0.1, 0.9]), threshold)


def test_average_precision_is_not_interpolated(spark):
    scored_df = scored_frame(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    actual = metrics.ranking_metrics(scored_df).first()
    assert (actual.roc_auc, actual.pr_auc) == approx((0.75, 5 / 6))


def test_constant_scores_and_single_class_groups(spark):
    teams = ["constant"] * 4 + ["stayers"] * 2 + ["leavers"] * 2
    scored_df = scored_frame(
        spark, [1, 0, 0, 0, 0, 0, 1, 1], [0.3] * 4 + [0.1, 0.9] * 2, team=teams
    )
    actual = {
        row.team: row for row in metrics.evaluate(scored_df, 0.5, ["team"]).collect()
    }
    assert (actual["constant"].roc_auc, actual["constant"].pr_auc) == (0.5, 0.25)
    for team in ("stayers", "leavers"):
        assert (actual[team].roc_auc, actual[team].pr_auc) == (None, None)
    assert (actual["stayers"].recall, actual["stayers"].false_negative_rate) == (
        0.0,
        None,
    )
    assert actual["leavers"].false_positive_rate is None


def test_ranking_metrics_match_reference_with_ties_and_duplicates(spark):
    rng = random.Random(1)
    labels = [int(rng.random() < 0.3) for _ in range(1500)]
    scores = [
        round(rng.random() * 0.8 + label * 0.2, rng.choice([1, 6])) for label in labels
    ]
    teams = [rng.choice(["a", "a", "b", None]) for _ in labels]
    scored_df = scored_frame(spark, labels, scores, team=teams)
    duplicated_df = scored_df.union(scored_df.where("id % 3 = 0")).repartition(5)

    actual = metrics.ranking_metrics(duplicated_df, ["team"], once_per="id").collect()
    assert {row.team for row in actual} == set(teams)
    for row in actual:
        team_indices = [index for index, team in enumerate(teams) if team == row.team]
        y = [labels[index] for index in team_indices]
        p = [scores[index] for index in team_indices]
        assert row.row_count == len(team_indices)
        assert (row.roc_auc, row.pr_auc) == approx(
            (pairwise_auc(y, p), reference_average_precision(y, p))
        )


def test_roc_auc_standard_error_matches_pairwise_delong(spark):
    rng = np.random.default_rng(2)
    labels = (rng.random(300) < 0.2).astype(int)
    scores = np.round(rng.random(300) * 0.7 + labels * 0.2, 1)
    concordance = (np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2
    variance = sum(
        means.var(ddof=1) / len(means)
        for means in (concordance.mean(0), concordance.mean(1))
    )

    actual = metrics.roc_auc_interval(
        scored_frame(spark, labels.tolist(), scores.tolist())
    ).first()
    assert actual.standard_error == approx(np.sqrt(variance))
    assert actual.upper_bound - actual.lower_bound == approx(
        2 * 1.96 * actual.standard_error
    )


def test_confusion_matrix_includes_zero_count_cells(spark):
    counts = metrics.threshold_metrics(
        scored_frame(spark, [1, 1, 0], [0.9, 0.8, 0.7]), 0.5
    )
    cells = metrics.confusion_cells(counts).orderBy("actual", "predicted").collect()
    assert list(map(tuple, cells)) == [(0, 0, 0), (0, 1, 1), (1, 0, 0), (1, 1, 2)]


def test_roc_curve_drops_redundant_points(spark):
    scored_df = scored_frame(spark, [1, 1, 1, 0, 0, 1], [0.9, 0.8, 0.7, 0.6, 0.5, 0.5])
    points = records(curves.roc_curve(scored_df), "point_no")
    assert [tuple(point.values()) for point in points] == [
        (0, None, 0.0, 0.0),
        (1, 0.9, 0.0, 0.25),
        (2, 0.7, 0.0, 0.75),
        (3, 0.6, 0.5, 0.75),
        (4, 0.5, 1.0, 1.0),
    ]
    assert curves.roc_curve(scored_df, drop_redundant=False).count() == 6


def test_precision_recall_curve_groups_tied_scores(spark):
    points = records(
        curves.pr_curve(scored_frame(spark, [1, 0, 1], [0.9, 0.9, 0.1])), "point_no"
    )
    assert [tuple(point.values()) for point in points] == [
        (0, None, 1.0, 0.0),
        (1, 0.9, 0.5, 0.5),
        (2, 0.1, 2 / 3, 1.0),
    ]
