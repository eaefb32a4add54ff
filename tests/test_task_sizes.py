"""Partition sizes and shuffle volume stay small relative to the input."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx
from riskscope.operators import joins, subgroups
from riskscope.schema import LABEL, SCORE
from tests.support import records


def test_subgroup_level_partitions_scale_with_unpivoted_row_count(spark, monkeypatch):
    columns = (
        "id % 3 AS team",
        "id % 5 AS site",
        f"id % 2 AS {LABEL}",
        f"id / 2e3 AS {SCORE}",
    )
    scored = spark.range(2000).selectExpr(*columns)
    groups = ["team", "site"]
    expected = records(
        subgroups.subgroup_metrics(scored, groups, 0.5, 1), *subgroups.SUBGROUP_KEYS
    )
    monkeypatch.setattr(subgroups, "LEVELS_PER_TASK", 400)
    assert subgroups._subgroup_levels(scored, groups, []).rdd.getNumPartitions() == 10
    actual = records(
        subgroups.subgroup_metrics(scored, groups, 0.5, 1), *subgroups.SUBGROUP_KEYS
    )
    assert actual == [approx(row) for row in expected]


@pytest.mark.parametrize("key", ["id", "greatest(id, 39000)"])
def test_join_lookup_uses_requested_partition_count(spark, key):
    facts = spark.range(40_000).selectExpr("id", f"{key} AS key")
    lookup = (
        spark.range(40_000).selectExpr("id AS key", "id + 1 AS value").hint("merge")
    )
    joined = joins.join_lookup(
        facts.union(facts), lookup, ["key"], "id", has_copies=True, tasks=9
    )
    assert joined.rdd.getNumPartitions() == 9
    assert (
        joined.count()
        == joined.where(F.col("value") == F.col("key") + 1).count()
        == 40_000
    )
