"""Preprocessing is fitted on training data only, and the operators match the encoder."""

from dataclasses import replace

import numpy as np
import pytest
from pytest import approx

from riskscope.errors import SizeError
from riskscope.models.encoder import VECTOR_COLUMN, Encoder, Slot
from riskscope.operators import preparation
from riskscope.operators.drift import feature_drift
from riskscope.operators.features import FeatureSet
from riskscope.settings import DEFAULTS
from riskscope.sources.local import local_frame
from tests.support import INF, NAN, TEST_DAY, TRAIN_DAY, column, records

SCHEMA = "id long, x double, same double, never double, team string"


@pytest.fixture(
    params=[preparation.MAX_VALUES_PER_TASK, 0], ids=["few values", "many values"]
)
def train(spark, request, monkeypatch):
    monkeypatch.setattr(preparation, "MAX_VALUES_PER_TASK", request.param)
    pairs = [(1.0, "b"), (2.0, "a"), (3.0, "b"), (4.0, "a"), (NAN, ""), (None, None)]
    rows = [(n, x, 1e9, None, team) for n, (x, team) in enumerate(pairs)]
    return local_frame(spark, rows, SCHEMA)


@pytest.fixture
def later(spark):
    return local_frame(
        spark, [(0, INF, 1e9 + 2, 5.0, None), (1, 900.0, None, None, "B")], SCHEMA
    )


def test_imputation_uses_interpolated_median_and_smallest_mode(train, later):
    imputed = preparation.impute_numeric(later, train, ["x", "never"])
    actual = records(preparation.impute_categorical(imputed, train, ["team"]), "id")
    assert [(row["x"], row["never"], row["team"]) for row in actual] == [
        (2.5, 5.0, "a"),
        (900.0, None, "B"),
    ]


def test_scaling_uses_population_stddev_after_imputation(train, later):
    actual = records(
        preparation.standardise(later, train, ["x", "same", "never"]), "id"
    )
    stddev = np.std([1, 2, 3, 4, 2.5, 2.5])
    assert [row["x"] for row in actual] == approx([0, 897.5 / stddev])
    assert [(row["same"], row["never"]) for row in actual] == [(2, None), (0, None)]


def test_unseen_category_has_no_one_hot_index(train, later):
    actual = records(preparation.encode_one_hot(later, train, ["team"], "id"), "id")
    assert [(row["width"], row["hot_index"]) for row in actual] == [(3, 1), (3, None)]


def test_encoder_and_lineage_have_same_slot_layout(train, later):
    features = FeatureSet.of(train.schema, ["id"])
    encoder = Encoder.fit(train, features)
    lineage = records(
        preparation.slot_lineage(train, features.numbers, features.text), "slot"
    )

    names = ["num__x", "num__same", "cat__team_", "cat__team_a", "cat__team_b"]
    assert [slot["slot_name"] for slot in lineage] == names
    assert [(slot["feature"], slot["category"]) for slot in lineage] == [
        (slot.feature, slot.category) for slot in encoder.slots
    ]
    assembled = preparation.assemble(
        later, train, features.numbers, features.text, "id"
    )
    vectors = column(assembled, "features", "id")
    assert (
        list(map(list, column(encoder.with_sparse_vector(later), VECTOR_COLUMN, "id")))
        == vectors
    )
    assert vectors == [[2.5, 1e9 + 2, 0, 1, 0], [900, 1e9, 0, 0, 0]]
    assert encoder.slots[3] == Slot("team", "a", fill_value=1.0, mean=0.5)


def test_drift_is_detected_only_for_shifted_feature(spark):
    rows = [
        (day, float(n), float(n + shift), "a" if n % 2 else None)
        for day, shift in ((TRAIN_DAY, 0), (TEST_DAY, 50))
        for n in range(100)
    ]
    df = local_frame(
        spark, rows, "snapshot_date date, steady double, moved double, team string"
    )
    train, *eval_periods = DEFAULTS.periods
    drift = records(
        feature_drift(df, FeatureSet.of(df.schema), train, eval_periods), "feature"
    )
    assert [row["split"] for row in drift] == ["test"] * 3
    assert [row["missing_rate"] for row in drift] == [0, 0, 0.5]
    assert [row["stability_index"] > 0.25 for row in drift] == [True, False, False]
    assert [row["stability_index"] for row in drift[1:]] == approx([0, 0])


def test_encoder_raises_on_too_many_inputs_instead_of_truncating(train):
    settings = replace(DEFAULTS, max_model_inputs=2)
    with pytest.raises(SizeError):
        Encoder.fit(train, FeatureSet.of(train.schema, ["id"]), settings)


@pytest.mark.parametrize("width", [50_001, 120_000])
def test_assemble_supports_large_vocabularies(spark, width):
    train = spark.range(width).selectExpr("id", "format_string('%06d', id) AS team")
    assembled = preparation.assemble(
        train.where("id % 25000 = 0"), train, [], ["team"], "id"
    )
    for row_id, vector in assembled.collect():
        assert (len(vector), sum(vector), vector[row_id]) == (width, 1, 1)
