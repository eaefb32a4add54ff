"""Large training sets are scanned once, and packed rows yield the same models as unpacked rows."""

from dataclasses import astuple, replace

import pytest
from pyspark.sql import functions as F
from pytest import approx

from riskscope.errors import SizeError
from riskscope.models import binned_boosting
from riskscope.operators.features import FeatureSet
from riskscope.schema import ENGAGEMENT
from riskscope.sources.tables import read_snapshots
from tests.test_binned_trees import make_trainer, force_large_data_path


def test_preprocessing_and_both_fits_share_single_scan(spark, study_dir, monkeypatch):
    force_large_data_path(monkeypatch)
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def count_reads(value):
        read_count.add(1)
        return value

    snapshots_df = read_snapshots(spark, study_dir).withColumn(
        ENGAGEMENT, count_reads(ENGAGEMENT)
    )
    trainer = make_trainer(snapshots_df, boosting_trees=2)
    assert (
        trainer.fit(["logistic", "boosting"])["boosting"].trees[0].cover == trainer.rows
    )
    assert read_count.value == trainer.rows


@pytest.mark.parametrize("kept", ["names", "numbers", "text"])
def test_packed_rows_produce_same_slots_and_weights(
    spark, study_dir, monkeypatch, kept
):
    base_trainer = make_trainer(read_snapshots(spark, study_dir).repartition(3))
    features = FeatureSet.of(
        base_trainer.train.select(*getattr(base_trainer.features, kept)).schema
    )
    expected = replace(base_trainer, features=features).logistic()
    force_large_data_path(monkeypatch)
    monkeypatch.setattr(binned_boosting, "BLOCK_ROWS", 257)
    actual = replace(base_trainer, features=features).logistic()
    for slot, expected_slot in zip(
        actual.encoder.slots, expected.encoder.slots, strict=True
    ):
        assert astuple(slot)[:3] == astuple(expected_slot)[:3]
        assert (slot.mean, slot.deviation) == approx(
            (expected_slot.mean, expected_slot.deviation), rel=1e-12
        )
    assert actual.weights == approx(expected.weights, abs=1e-9)


def test_packed_rows_enforce_max_model_inputs(spark, study_dir, monkeypatch):
    force_large_data_path(monkeypatch)
    with pytest.raises(SizeError, match="max_model_inputs"):
        make_trainer(read_snapshots(spark, study_dir), max_model_inputs=5).logistic()
