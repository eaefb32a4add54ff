"""Salted joins return the same rows as regular joins and spread hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from riskscope.operators import joins


@pytest.fixture
def shuffle_joins_only(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def make_lookup_table(spark):
    return spark.range(500).selectExpr("id AS key", "id * 2 AS value")


def assert_same_rows(actual, expected):
    actual = actual.select(*expected.columns)
    assert actual.exceptAll(expected).isEmpty() and expected.exceptAll(actual).isEmpty()


def test_salted_join_spreads_hot_key_without_losing_rows(spark, shuffle_joins_only):
    fact_df = spark.range(120_000).selectExpr(
        "id", "if(id % 4 > 0, 7, nullif(id % 1000, 0)) AS key"
    )
    joined_df = joins.join_lookup(
        fact_df.union(fact_df.limit(50)), make_lookup_table(spark), ["key"], "id", True
    )

    assert joins.hot_keys(fact_df, ["key"]).count() == 1
    assert_same_rows(joined_df, fact_df.join(make_lookup_table(spark), "key", "left"))
    partition_sizes = joined_df.groupBy(F.spark_partition_id()).count()
    assert max(row["count"] for row in partition_sizes.collect()) < 0.4 * 120_000


def test_every_hot_key_is_salted_in_proportion_to_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    fact_df = spark.range(20_005).selectExpr(
        "id", "if(id < 15005, id div 10, -1) AS key"
    )
    keys_per_salt_count = joins.hot_keys(fact_df, ["key"]).groupBy("lanes").count()
    assert dict(keys_per_salt_count.collect()) == {4: 1500, 2000: 1}
    joined_df = joins.join_lookup(fact_df, make_lookup_table(spark), ["key"], "id")
    assert_same_rows(joined_df, fact_df.join(make_lookup_table(spark), "key", "left"))


def test_join_skewed_on_both_sides_emits_each_pair_once(
    spark, shuffle_joins_only, monkeypatch
):
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 30)
    left_df = spark.range(150).selectExpr(
        "id AS a", "greatest(id - 90, 0) div 2 AS key"
    )
    right_df = spark.range(120).selectExpr("id AS b", "id div 50 AS key")
    joined_df = joins.join_many_to_many(left_df, right_df, ["key"], "a", "b")
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    partition_sizes = joined_df.groupBy(F.spark_partition_id()).count()
    assert (
        max(row["count"] for row in partition_sizes.collect())
        < 0.45 * joined_df.count()
    )


def test_deduplication_adds_no_shuffle_without_hot_keys(spark, shuffle_joins_only):
    fact_df = spark.range(2000).selectExpr("id", "id % 700 AS key")
    joined_df = joins.join_lookup(
        fact_df.union(fact_df), make_lookup_table(spark), ["key"], "id", has_copies=True
    )

    assert_same_rows(joined_df, fact_df.join(make_lookup_table(spark), "key", "left"))
    assert (
        joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    )


@pytest.mark.parametrize(
    "limit, joined_by", [(500, "BroadcastHashJoin"), (499, "SortMergeJoin")]
)
def test_broadcasts_only_tables_within_row_limit(
    spark, shuffle_joins_only, monkeypatch, limit, joined_by
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    fact_df = spark.range(2000).selectExpr("id", "id % 700 AS key")
    for joined_df in (
        fact_df.join(joins.broadcast_if_small(make_lookup_table(spark)), "key", "left"),
        joins.join_summary(
            fact_df, make_lookup_table(spark), ["key"], "id", summary_rows=500
        ),
    ):
        assert joined_by in joined_df._jdf.queryExecution().executedPlan().toString()
        assert_same_rows(
            joined_df, fact_df.join(make_lookup_table(spark), "key", "left")
        )
