"""Tests that exact percentiles match NumPy and approximations stay within their error bounds."""

import math
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pytest import approx

from riskscope.errors import SettingsError
from riskscope.operators import estimates, quantiles
from riskscope.plans import bands, evaluation, preparation
from riskscope.schema import LABEL, SCORE
from tests.support import (
    column,
    score_log_row,
    pairwise_auc,
    scored_frame,
    reference_average_precision,
    read_stored_rows,
    write_table,
)


@pytest.fixture(scope="module")
def data_dir(odd_dir, tmp_path_factory) -> str:
    """Write the edge-case score log plus a model with more scores than a quantile sketch retains."""
    rng = random.Random(2)
    tmp_dir = tmp_path_factory.mktemp("estimates")
    scores = [rng.random() ** 3 for _ in range(30_000)]
    extra_rows = [
        score_log_row(10**7 + n, int(rng.random() < score), score, model_id=20)
        for n, score in enumerate(scores)
    ]
    for rows in (
        read_stored_rows(odd_dir, "model_scores"),
        extra_rows[::2],
        extra_rows[1::2],
    ):
        write_table(tmp_dir, "model_scores", rows)
    return str(tmp_dir)


def scores_by_model(data_dir: str) -> dict[int, list[dict]]:
    by_model = defaultdict(list)
    for row in {
        row["score_id"]: row for row in read_stored_rows(data_dir, "model_scores")
    }.values():
        if row[SCORE] is not None and 0 <= row[SCORE] <= 1:
            by_model[row["model_id"]].append(row)
    return by_model


@pytest.mark.parametrize(
    "values", [[0.4], [0.1, 0.2, 0.3, 0.9], [0.5] * 9 + [0.0, 0.7, 1.0]]
)
def test_exact_percentiles_interpolate(spark, values):
    actual_df = quantiles.percentiles(
        scored_frame(spark, [0] * len(values), values), SCORE
    )
    expected = np.percentile(values, quantiles.SCORE_PERCENTILES)
    assert column(actual_df, "value", "percentile") == approx(expected)


def test_rejects_percentile_above_100(spark):
    with pytest.raises(SettingsError):
        quantiles.percentiles(scored_frame(spark, [0], [0.5]), SCORE, [101])


def test_approx_percentiles_within_error_bounds(spark, data_dir):
    by_model = scores_by_model(data_dir)
    actual = evaluation.approx_score_percentiles(spark, data_dir).collect()
    assert len(actual) == 8 * len(by_model)
    for row in actual:
        scores = np.array([score[SCORE] for score in by_model[row.model_id]])
        quantile = row.percentile / 100
        assert row.row_count == len(scores) and row.estimate in scores
        assert (scores <= row.estimate).sum() >= (quantile - 0.001) * len(scores) - 1
        assert (scores < row.estimate).sum() <= (quantile + 0.001) * len(scores) + 1
        if row.percentile in (0, 100):
            assert row.estimate == np.percentile(scores, row.percentile)


def test_approx_bands_within_error_bounds(spark, data_dir):
    by_model = scores_by_model(data_dir)
    pdf = bands.approx_risk_bands(spark, data_dir).toPandas()
    assert sorted(pdf.score_id) == sorted(
        r["score_id"] for rows in by_model.values() for r in rows
    )
    for _, rows in pdf.groupby("model_id"):
        fraction_above = (rows[SCORE].rank(method="min", ascending=False) - 1) / len(
            rows
        )
        fraction_at_or_above = rows[SCORE].rank(method="max", ascending=False) / len(
            rows
        )
        assert ((rows.risk_band - 1) / 10 <= fraction_at_or_above + 0.005).all()
        assert (rows.risk_band / 10 >= fraction_above - 0.005).all()
        assert rows.groupby(SCORE).risk_band.nunique().max() == 1
        assert rows.sort_values(SCORE).risk_band.is_monotonic_decreasing


def test_approx_ranking_metrics_within_error_bounds(spark, data_dir):
    metrics_df = evaluation.approx_ranking_metrics(spark, data_dir)
    metrics_by_model = {row.model_id: row for row in metrics_df.collect()}
    for model_id, rows in scores_by_model(data_dir).items():
        labelled_scores = [
            (row[LABEL], row[SCORE]) for row in rows if row[LABEL] in (0, 1)
        ]
        labels, scores = zip(*labelled_scores, strict=True)
        if len(set(labels)) < 2:
            assert model_id not in metrics_by_model
            continue
        row, tol = metrics_by_model[model_id], 1 / sum(labels)
        assert (row.row_count, row.positive_cases) == (len(labels), sum(labels))
        assert row.roc_auc == approx(pairwise_auc(labels, scores), abs=0.002 + tol)
        assert row.pr_auc == approx(
            reference_average_precision(labels, scores), abs=0.005 + tol
        )
    assert metrics_by_model[3].roc_auc == 0.5


def test_falls_back_to_exact_ranking_when_bins_are_too_coarse(spark):
    scored_df = scored_frame(
        spark,
        [0] * 50 + [1] * 50,
        [0.3 + n * 1e-9 for n in range(100)],
        model=["m"] * 100,
    )
    assert estimates.binned_ranking_metrics(scored_df).first().roc_auc_error == 0.5
    actual = estimates.approximate_ranking_metrics(scored_df, "model").first()
    assert (actual.roc_auc, actual.pr_auc) == (1, 1)


def test_approx_medians_within_error_bounds(spark, odd_dir):
    snapshots = read_stored_rows(odd_dir, "employee_snapshots")
    train = [row for row in snapshots if (row["snapshot_date"] or date.max).year < 2026]
    actual = preparation.approx_train_medians(spark, odd_dir).collect()
    assert len(actual) == 14
    for row in actual:
        values = [
            record[row.feature] for record in train if record[row.feature] is not None
        ]
        values = np.array([value for value in values if math.isfinite(value)])
        assert (row.observed_rows, row.missing_rows) == (
            len(values),
            len(train) - len(values),
        )
        if len(values) == 0:
            assert row.median_estimate is None
        else:
            tail_counts = (values < row.median_estimate).sum(), (
                values > row.median_estimate
            ).sum()
            assert max(tail_counts) <= 0.501 * len(values) + 1
