"""Tests that speculative splits reduce passes over the data without changing the boosted trees."""

import numpy as np
import pytest
from pyspark import RDD

from riskscope import catalog
from riskscope.models import forecast
from riskscope.models.forecast import HistogramForecast
from riskscope.sources.tables import read_snapshots
from tests.support import SMALL_MODELS
from tests.test_binned_trees import make_trainer, force_large_data_path


@pytest.fixture
def passes(monkeypatch) -> list[RDD]:
    reduced_rdds = []
    original_tree_reduce = RDD.treeReduce

    def tree_reduce_spy(rdd, *args, **kwargs):
        reduced_rdds.append(rdd)
        return original_tree_reduce(rdd, *args, **kwargs)

    force_large_data_path(monkeypatch)
    monkeypatch.setattr(RDD, "treeReduce", tree_reduce_spy)
    return reduced_rdds


def test_speculative_splits_reduce_passes_and_match_level_wise_training(
    spark, study_dir, passes, monkeypatch
):
    trainer = make_trainer(read_snapshots(spark, study_dir), boosting_trees=12)
    speculative_model = trainer.boosting()
    assert len(passes) <= 20
    passes.clear()
    monkeypatch.setattr(forecast, "MAX_BINS", 0)
    assert trainer.boosting() == speculative_model and len(passes) == 36


@pytest.mark.parametrize("depth", [1, 2, 5])
def test_mispredicted_splits_do_not_change_trees(
    spark, study_dir, passes, monkeypatch, depth
):
    trainer = make_trainer(
        read_snapshots(spark, study_dir), boosting_trees=4, boosting_depth=depth
    )
    original_tally = HistogramForecast.tally
    rng = np.random.default_rng(1)

    def noisy_tally(self, path):
        histogram = original_tally(self, path)
        if histogram is not None:
            histogram[:-1, 1] = rng.normal(size=len(histogram) - 1)
        return histogram

    monkeypatch.setattr(HistogramForecast, "tally", noisy_tally)
    speculative_model = trainer.boosting()
    assert len(passes) <= 4 * depth + 2
    monkeypatch.setattr(forecast, "MAX_BINS", 0)
    assert trainer.boosting() == speculative_model


@pytest.mark.parametrize(
    "job",
    [
        "error_analysis_report",
        "calibration_analysis",
        "subgroup_analysis_report",
        "threshold_selection",
        "final_evaluation",
    ],
)
def test_large_study_averages_under_two_passes_per_tree(spark, study_dir, passes, job):
    assert catalog.jobs()[job](spark, study_dir, settings=SMALL_MODELS).count()
    assert SMALL_MODELS.boosting_trees <= len(passes) < 2 * SMALL_MODELS.boosting_trees
