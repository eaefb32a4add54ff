"""Tree SHAP and permutation importance against brute force, and what is built from them."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pytest import approx

from riskscope.errors import ContractError
from riskscope.models import shapley
from riskscope.models.boosting import BoostedTrees, Node
from riskscope.models.encoder import Encoder, Slot
from riskscope.models.store import load_serving_trees
from riskscope.operators import attribution
from riskscope.plans import explanations
from riskscope.schema import EMPLOYEE_ID, FEATURES, LABEL, SCORE
from riskscope.settings import DEFAULTS
from riskscope.sources.local import local_frame
from riskscope.sources.tables import labelled, read_snapshots
from tests import brute_force
from tests.support import NAN, column, records

RAW_SCHEMA = "a double, b double, c double, team string"
SLOTS = (
    Slot("a", None, 0.5),
    Slot("b", None, 0.0),
    Slot("c", None, 1.0),
    Slot("team", "red", 1.0),
    Slot("team", "", 0.0),
)


def random_tree(rng: random.Random, depth: int) -> Node:
    if depth == 0 or rng.random() < 0.1:
        return Node(rng.randrange(1, 50), rng.uniform(-1, 1))
    left = random_tree(rng, depth - 1)
    right = random_tree(rng, depth - 1)
    split = rng.randrange(len(SLOTS)), rng.choice([0.25, 0.5, 0.75])
    return Node(left.cover + right.cover, 0.0, *split, left, right)


def test_contributions_match_brute_force_shapley_values(spark):
    rng = random.Random(4)
    model = BoostedTrees(
        Encoder(SLOTS), tuple(random_tree(rng, depth) for depth in range(6))
    )
    numbers = [0.0, 0.25, 0.5, 0.6, 1.0, NAN, None]
    teams = ["red", "", "Red", None]
    rows = [(*rng.choices(numbers, k=3), rng.choice(teams)) for _ in range(40)]
    df = local_frame(spark, rows, RAW_SCHEMA)

    shap_rows = records(shapley.with_slot_contributions(model.with_log_odds(df), model))
    assert len(shap_rows) == len(rows)
    for row in shap_rows:
        assert row[SCORE] == approx(brute_force.tree_score(model, row))
        assert row["slot_values"] == approx(
            brute_force.shapley_values(model, row), abs=1e-12
        )
        assert shapley.base_value(model) + sum(row["slot_values"]) == approx(
            row["log_odds"]
        )


def test_model_without_splits_has_zero_contributions(spark):
    model = BoostedTrees(Encoder(SLOTS), (Node(10, -2.0),))
    df = local_frame(spark, [(1.0, 1.0, 1.0, "red")], RAW_SCHEMA)
    shap_row = shapley.with_contributions(df, model, df.columns).first()
    assert tuple(shap_row) == (0, 0, 0, 0, -2)


def test_signed_slot_values_are_summed_by_feature_before_ranking(spark):
    rows = [(1, [0.1, 0.2, -0.05]), (2, [-0.3, -0.5, 0.5])]
    slots_df = local_frame(spark, rows, "id long, slot_values array<double>")
    features = ["age", "team", "unused"]
    shap_df = attribution.sum_slots_by_feature(
        slots_df, ["age", "team", "team"], features
    )

    assert column(shap_df, "team", "id") == approx([0.15, 0])
    ranked = records(attribution.summarise_importance(shap_df, features), "rank")
    assert [row["feature"] for row in ranked] == features
    assert [row["mean_abs_shap"] for row in ranked] == approx([0.2, 0.075, 0])
    reasons = records(
        attribution.explode_top_reasons(shap_df, features, top=2), "id", "local_rank"
    )
    assert [(row["feature"], row["direction"]) for row in reasons] == [
        ("team", "higher"),
        ("age", "higher"),
        ("age", "lower"),
        ("team", "lower"),
    ]
    with pytest.raises(ContractError, match="slots map to badge"):
        attribution.sum_slots_by_feature(slots_df, ["age", "team", "badge"], features)


def test_invalid_attributions_are_quarantined_once_with_reason(
    spark, odd_dir, tmp_path
):
    explanations.shap_rollup(spark, odd_dir, str(tmp_path))
    reasons = column(spark.read.parquet(str(tmp_path / "quarantine")), "reason")
    assert reasons == ["non_finite_value"] * 4 + ["null_array"] + ["wrong_length"] * 2


@pytest.fixture(scope="module")
def validation(spark, odd_dir):
    df = labelled(read_snapshots(spark, odd_dir), DEFAULTS.validation)
    return df.select(EMPLOYEE_ID, LABEL, *FEATURES)
