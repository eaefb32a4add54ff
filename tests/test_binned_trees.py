"""Tests for the histogram-based tree training used on large training sets."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pytest import approx

from riskscope.errors import SizeError
from riskscope.models import binned_boosting, binned_forest, binning, store, training
from riskscope.models.encoder import VECTOR_COLUMN
from riskscope.models.training import Trainer
from riskscope.operators.features import FeatureSet
from riskscope.schema import EMPLOYEE_ID, LABEL, SCORE, SNAPSHOT_SCHEMA
from riskscope.sources.tables import labelled, read_snapshots
from tests.support import (
    SMALL_MODELS,
    column,
    pairwise_auc,
    make_snapshots,
    write_table,
)


def make_trainer(df, **overrides) -> Trainer:
    train_df = labelled(df, SMALL_MODELS.train)
    settings = replace(SMALL_MODELS, **overrides)
    return Trainer.of(train_df, EMPLOYEE_ID, FeatureSet.of(SNAPSHOT_SCHEMA), settings)


def force_large_data_path(monkeypatch) -> None:
    monkeypatch.setattr(training, "MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr(binned_forest, "PARTITION_ROWS", 700)
    for estimator in (GBTClassifier, RandomForestClassifier):
        monkeypatch.setattr(estimator, "fit", None)


def test_binned_forest_nodes_match_bootstrap_positive_rates(
    spark, study_dir, monkeypatch
):
    force_large_data_path(monkeypatch)
    trainer = make_trainer(read_snapshots(spark, study_dir))
    forest = trainer.forest()
    partitions = trainer._vectors(binned_forest.PARTITION_ROWS).rdd.glom().collect()
    features = np.array(
        [row[VECTOR_COLUMN].toArray() for rows in partitions for row in rows]
    )
    labels = np.array([row[LABEL] for rows in partitions for row in rows])
    grower = binned_forest._TreeGrower(None, 0, SMALL_MODELS.seed)
    votes = np.zeros(len(labels))
    assert (len(partitions), len(forest.trees)) == (2, SMALL_MODELS.forest_trees)

    for tree_index, tree in enumerate(forest.trees):
        weights = np.hstack(
            [grower.bootstrap(tree_index, n, len(partitions[n])) for n in (0, 1)]
        )
        assert (weights.mean(), weights.var()) == approx((1, 1), abs=0.25)
        node_masks = {0: np.ones(len(labels), bool)}
        for node, (slot, split_value, left, positive_rate) in enumerate(
            zip(*tree, strict=True)
        ):
            mask = node_masks[node]
            assert positive_rate == approx(
                np.average(labels[mask], weights=weights[mask])
            )
            if slot < 0:
                votes += mask * positive_rate
            else:
                goes_left = features[:, slot] <= split_value
                node_masks[left], node_masks[left + 1] = (
                    mask & goes_left,
                    mask & ~goes_left,
                )
    scores = column(forest.score(trainer.train), SCORE)
    assert sorted(scores) == approx(sorted(votes / len(forest.trees)))
    assert pairwise_auc(labels, votes) > 0.8


def test_binned_forest_ignores_partitioning_and_round_trips(
    spark, study_dir, tmp_path, monkeypatch
):
    force_large_data_path(monkeypatch)
    df = read_snapshots(spark, study_dir)
    store.save_model(spark, make_trainer(df.repartition(5)).forest(), str(tmp_path))
    forests = make_trainer(df).forest(), store.load_model(spark, str(tmp_path))
    fitted, loaded = (
        column(forest.score(df), SCORE, EMPLOYEE_ID) for forest in forests
    )
    assert len(fitted) == 1800 and loaded == fitted
    with pytest.raises(SizeError, match="too many nodes"):
        make_trainer(df, max_model_entries=10).forest()


def test_binned_boosting_matches_mllib(spark, tmp_path, monkeypatch):
    df = read_snapshots(
        spark, write_table(tmp_path, "employee_snapshots", make_snapshots(18_000))
    )
    trainer = make_trainer(df, boosting_trees=6)
    expected = trainer.boosting()
    force_large_data_path(monkeypatch)
    monkeypatch.setattr(binned_boosting, "BLOCK_ROWS", 2500)
    monkeypatch.setattr(binned_boosting, "TREES_PER_REFRESH", 2)
    actual = trainer.boosting()
    assert [tree.cover for tree in actual.trees] == [12_000] * 6
    scores = [
        column(model.score(df), SCORE, EMPLOYEE_ID) for model in (actual, expected)
    ]
    assert scores[0] == approx(scores[1], abs=1e-9)


def test_histograms_bundle_low_cardinality_features_and_stay_exact(monkeypatch):
    num_bins = [32, 5000, 1, 7, 32, 4, 256, 16]
    rng = np.random.default_rng(1)
    bins = np.array([rng.integers(k, size=3000) for k in num_bins], "u2")
    labels = rng.integers(2, size=3000)
    feature, first_bin = np.array(
        [(n, b) for n, k in enumerate(num_bins) for b in range(1, k)]
    ).T
    in_bin = bins[feature] == first_bin[:, None]
    expected = np.column_stack([in_bin.sum(axis=1), in_bin @ (2 * labels - 1)])
    input_sizes, original_bincount = [], np.bincount

    def bincount_spy(indices, *args, **kwargs):
        input_sizes.append(len(indices))
        return original_bincount(indices, *args, **kwargs)

    monkeypatch.setattr(np, "bincount", bincount_spy)
    splits = binning.CandidateSplits(None, None, feature, first_bin, None, num_bins)
    (actual,) = binned_boosting._compute_histograms(
        splits, [], 2.0, {}, [1], [(bins, labels, np.zeros(3000))]
    )
    assert np.array_equal(actual[0, :-1], expected)
    assert input_sizes == [3000] * 8
