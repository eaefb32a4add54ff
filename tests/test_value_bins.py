"""Tests for drift and feature effects, which both keep tied values in the same bin."""

import math
from datetime import date

import pytest
from pytest import approx

from riskscope.operators.drift import feature_drift, score_drift
from riskscope.operators.effects import feature_effects
from riskscope.operators.features import FeatureSet
from riskscope.settings import DEFAULTS
from riskscope.sources.local import local_frame
from tests.support import (
    INF,
    NAN,
    TRAIN_DAY,
    VALIDATION_DAY,
    score_log_row,
    records,
    table_frame,
)


def test_score_drift_is_nonzero_only_when_distribution_shifts(spark):
    april, may = date(2026, 4, 30), date(2026, 5, 1)
    baseline = [0.1] * 6 + [0.4] * 2
    shifted = [0.1] * 2 + [0.4] * 6
    scores_by_day = {
        TRAIN_DAY: shifted,
        None: shifted,
        VALIDATION_DAY: baseline,
        april: baseline,
        may: shifted,
    }
    dated_scores = [
        (day, score) for day, scores in scores_by_day.items() for score in scores
    ]
    rows = [
        score_log_row(n, None, score, snapshot_date=day)
        for n, (day, score) in enumerate(dated_scores)
    ]
    no_baseline_row = score_log_row(-1, None, 0.5, model_id=2, snapshot_date=may)
    scores_df = table_frame(
        spark, "model_scores", [*rows, *[rows[-1]] * 50, no_baseline_row]
    )

    drift_df = score_drift(scores_df, "score_id", DEFAULTS.validation, ["model_id"])
    stable, drifted = records(drift_df, "month_start")
    assert (stable["month_start"], stable["stability_index"]) == (date(2026, 4, 1), 0)
    assert (drifted["baseline_rows"], drifted["row_count"]) == (8, 8)
    assert drifted["stability_index"] == approx(2 * 4 / 9 * math.log(6.5 / 2.5))
    assert (drifted["baseline_mean_score"], drifted["mean_score"]) == approx(
        (0.175, 0.325)
    )


def test_feature_effects_bin_ties_together_and_missing_values_separately(spark):
    hours = [1.0, 1.0, 1.0, 2.0, 3.0, NAN, INF, None]
    teams = ["", "", "red", "red", "red", "red", None, None]
    shap_values = [1.0, 1.0, -2.0, 4.0, 6.0, 0.0, 3.0, 3.0]
    rows = zip(hours, teams, shap_values, strict=True)
    df = local_frame(spark, rows, "hours double, team string, push double")
    features = FeatureSet.of(df.drop("push").schema)

    effects_df = feature_effects(
        df, features, {"hours": "push", "team": "push"}, bins=2
    )
    assert [
        tuple(row)
        for row in effects_df.orderBy("feature", "category", "value_bin").collect()
    ] == [
        ("hours", None, None, None, None, 3, 2.0, 2.0),
        ("hours", None, 1, 1.0, 1.0, 3, 0.0, 4 / 3),
        ("hours", None, 2, 2.0, 3.0, 2, 5.0, 5.0),
        ("team", None, None, None, None, 2, 3.0, 3.0),
        ("team", "", None, None, None, 2, 1.0, 1.0),
        ("team", "red", None, None, None, 4, 2.0, 3.0),
    ]


# Population stability index (PSI) when bin counts shift from (8, 92) to (100, 0), smoothed by 0.5 each.
RARE_VALUE_SHIFT_PSI = 92 / 101 * (math.log(100.5 / 8.5) + math.log(92.5 / 0.5))


@pytest.mark.parametrize("rare, frequent", [(0.05, 0.3), (0.3, 0.05)])
def test_detects_drift_to_adjacent_rare_value_in_both_directions(spark, rare, frequent):
    values = [rare] * 8 + [frequent] * 92 + [rare] * 100
    days = [TRAIN_DAY] * 100 + [VALIDATION_DAY] * 100
    rows = [
        score_log_row(n, None, x, snapshot_date=day)
        for n, (x, day) in enumerate(zip(values, days))
    ]
    scores_df = table_frame(spark, "model_scores", rows)
    features = FeatureSet.of(scores_df.select("predicted_probability").schema)
    for drift_df in (
        feature_drift(scores_df, features, DEFAULTS.train, [DEFAULTS.validation]),
        score_drift(scores_df, "score_id", DEFAULTS.train),
    ):
        assert [row.stability_index for row in drift_df.collect()] == approx(
            [RARE_VALUE_SHIFT_PSI]
        )


def test_feature_effects_bin_rare_values_separately_from_adjacent_frequent_value(spark):
    rows = [(0.0, 2.3)] * 8 + [(1.0, -0.2)] * 89 + [(2.0, 0.7)] * 3
    df = local_frame(spark, rows, "flag double, push double")
    effects_df = feature_effects(
        df, FeatureSet.of(df.drop("push").schema), {"flag": "push"}
    )
    actual_df = effects_df.orderBy("value_bin").select(
        "value_bin", "record_count", "mean_signed_shap"
    )
    assert actual_df.collect() == [
        approx(row) for row in [(1, 8, 2.3), (2, 89, -0.2), (3, 3, 0.7)]
    ]
