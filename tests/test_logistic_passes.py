"""Logistic regression reuses precomputed row blocks on every pass over the data."""

import numpy as np
import pytest
from pytest import approx

from riskscope.models import newton
from riskscope.settings import DEFAULTS
from riskscope.sources.tables import read_snapshots
from tests.test_binned_trees import make_trainer


@pytest.mark.parametrize("sites", [5, 700])
def test_fit_reads_one_block_per_partition_and_converges(spark, monkeypatch, sites):
    design_df = spark.range(0, 3000, 1, 2).selectExpr(
        "0 AS problem",
        "double(id % 7 > 4 OR id % 15 = 0) AS target",
        "array(double(id % 7)) AS numbers",
        f"array(int(2 + id % 3), int(5 + id % {sites})) AS hot",
    )
    block_counts = []
    original_derivatives = newton._summed_derivatives

    def spy_derivatives(blocks, *args):
        block_counts.append(blocks.count())
        return original_derivatives(blocks, *args)

    monkeypatch.setattr(newton, "_summed_derivatives", spy_derivatives)
    weights = newton.minimise_log_loss(design_df, {0: np.zeros(5 + sites)}, DEFAULTS)[0]
    assert set(block_counts) == {2}

    gradient = np.r_[0, weights[1:]]
    for row in design_df.collect():
        inputs = np.zeros(len(weights))
        inputs[[0, *row.hot]], inputs[1] = 1, row.numbers[0]
        gradient += inputs * (1 / (1 + np.exp(-inputs @ weights)) - row.target)
    assert gradient == approx(0, abs=1e-6)


def test_large_fit_reaches_same_optimum_in_fewer_full_passes(
    spark, study_dir, monkeypatch
):
    trainer = make_trainer(read_snapshots(spark, study_dir).repartition(12))
    block_counts = []
    original_derivatives = newton._summed_derivatives

    def spy_derivatives(blocks, *args):
        block_counts.append(blocks.count())
        return original_derivatives(blocks, *args)

    monkeypatch.setattr(newton, "_summed_derivatives", spy_derivatives)
    expected = trainer.logistic()
    baseline_passes = block_counts.count(12)
    block_counts.clear()
    monkeypatch.setattr(newton, "ROUGH_ROWS", trainer.rows // 4)
    assert trainer.logistic().weights == approx(expected.weights, abs=1e-9)
    assert block_counts[-1] == 12 and block_counts.count(12) < baseline_passes
