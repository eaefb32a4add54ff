"""Check confidence intervals and significance tests against published and brute-force results."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from riskscope.functions.uncertainty import gap_z_score, wilson_bounds
from riskscope.operators import comparison, joins, subgroups
from riskscope.schema import LABEL, SCORE
from riskscope.sources.local import local_frame
from tests.support import pairwise_auc, records, scored_frame

CASES_SCHEMA = (
    f"study string, model_id long, employee_id string, {LABEL} long, {SCORE} double"
)


def test_wilson_bounds_match_published_values(spark):
    # Worked examples from Newcombe (1998), plus the complement of the 0/20 case.
    expected = {
        (81, 263): (0.2553, 0.3662),
        (15, 148): (0.0624, 0.1605),
        (0, 20): (0.0, 0.1611),
        (1, 29): (0.0061, 0.1718),
        (20, 20): (0.8389, 1.0),
    }
    counts_df = local_frame(spark, expected, "hits long, rows long")
    actual = counts_df.select(
        "*", *wilson_bounds(F.col("hits"), F.col("rows"))
    ).collect()
    assert len(actual) == len(expected)
    for successes, trials, *bounds in actual:
        assert bounds == approx(expected[successes, trials], abs=5e-5)


def test_counts_in_the_trillions_do_not_overflow(spark):
    counts = [F.lit(count * 10**12) for count in (1, 4, 2, 8)]
    actual = (
        spark.range(1).select(*wilson_bounds(*counts[:2]), gap_z_score(*counts)).first()
    )
    assert tuple(actual) == approx((0.25, 0.25, 0), abs=1e-6)


def test_rest_rate_includes_groups_below_minimum_size(spark):
    scores = [0.9, 0.9, 0.9, 0.1, 0.1, 0.1]
    scored_df = scored_frame(
        spark, [1] * 6, scores, team=[None] * 4 + ["a", "b"], site=["only"] * 6
    )
    disparity_df = subgroups.subgroup_disparity(
        scored_df, ["team", "site"], 0.5, minimum_size=3
    )

    assert disparity_df.where("metric = 'false_positive_rate'").isEmpty()
    site, team = records(disparity_df.where("metric = 'recall'"), "group_column")
    assert (site["rate"], site["rest_rate"], site["z_score"]) == (0.5, None, None)
    assert (team["group_value"], team["rate"], team["rest_rate"]) == (None, 0.75, 0)
    assert team["z_score"] == approx(np.sqrt(3))


@pytest.mark.parametrize("hot_key_rows", [joins.HOT_KEY_ROWS, 20])
def test_auc_gaps_match_pairwise_reference(spark, monkeypatch, hot_key_rows):
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_key_rows)
    rng = np.random.default_rng(2)
    labels = (rng.random(120) < 0.3).astype(int)
    best_scores = (rng.random(120) + labels * 0.6) / 2
    scores = {
        1: np.full(120, 0.3),
        2: best_scores.round(1),
        3: best_scores,
        4: best_scores,
        5: rng.random(120),
    }
    rows = [
        ("spring", model_id, f"E{i}", int(labels[i]), float(score))
        for model_id in scores
        for i, score in enumerate(scores[model_id])
    ]
    rows += [("spring", model_id, "disputed", model_id % 2, 0.5) for model_id in scores]
    rows += [("one leaver", 6, f"E{i}", int(i == 0), 0.5) for i in range(5)]
    actual = records(
        comparison.auc_gaps_to_best_model(local_frame(spark, rows, CASES_SCHEMA)),
        "model_id",
    )

    def compute_concordance(model_id: int) -> np.ndarray:
        return (
            np.sign(
                scores[model_id][labels == 1][:, None] - scores[model_id][labels == 0]
            )
            / 2
        )

    best_model_id = max(
        scores, key=lambda model_id: compute_concordance(model_id).sum()
    )
    assert [(row["model_id"], row["leader_id"]) for row in actual] == [
        (n, best_model_id) for n in scores
    ]
    for row in actual:
        pairwise_gaps = compute_concordance(best_model_id) - compute_concordance(
            row["model_id"]
        )
        delong_components = pairwise_gaps.mean(axis=0), pairwise_gaps.mean(axis=1)
        std_error = np.sqrt(
            sum(values.var(ddof=1) / len(values) for values in delong_components)
        )
        assert row["row_count"] == 120
        assert row["roc_auc"] == approx(pairwise_auc(labels, scores[row["model_id"]]))
        assert (row["shortfall"], row["standard_error"]) == approx(
            (pairwise_gaps.mean(), std_error)
        )
        assert row["z_score"] == (
            approx(pairwise_gaps.mean() / std_error) if std_error else None
        )
