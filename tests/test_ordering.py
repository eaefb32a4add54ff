"""Ranks, running totals and segment totals match an in-memory sort regardless of data skew."""

import random
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from riskscope.operators import joins, ranges
from riskscope.operators.bands import equal_count_band_rule
from riskscope.operators.ordering import OrderedGroups
from riskscope.operators.segments import segment_totals
from riskscope.sources.local import local_frame
from tests.support import records

SCHEMA = "team string, key double, id long, amount long"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return skewed rows with one dominant team, a null team and about half the sort keys tied."""
    rng = random.Random(3)
    return [
        (
            rng.choice(["big"] * 6 + ["small", None]) if row_id else "alone",
            rng.choice([0.5, rng.random()]),
            row_id,
            rng.randrange(5),
        )
        for row_id in range(3000)
    ]


def group_by_team(rows) -> dict:
    teams = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:3]):
        teams[row[0]].append(row)
    return teams


def key_order() -> list:
    return [F.col("key"), F.col("id")]


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_running_totals_and_lead_values(spark, rows, partitions):
    df = local_frame(spark, rows, SCHEMA).repartition(partitions)
    ordered = OrderedGroups.of(df, ["team"], key_order()).with_positions()
    ordered = ordered.with_running_totals({"amount": F.col("amount")}).with_next(
        "next", "id"
    )
    rows_by_id = {row["id"]: row for row in records(ordered.to_frame())}

    assert len(rows_by_id) == len(rows)
    for members in group_by_team(rows).values():
        actual = [rows_by_id[member[2]] for member in members]
        totals = list(accumulate(member[3] for member in members))
        assert [row["position"] for row in actual] == list(range(1, len(members) + 1))
        assert [row["running_amount"] for row in actual] == totals
        assert {(row["group_size"], row["total_amount"]) for row in actual} == {
            (len(members), totals[-1])
        }
        next_ids = [row["next"] and row["next"].id for row in actual]
        assert next_ids == [*(member[2] for member in members[1:]), None]


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_ROWS, 0])
def test_segment_totals_deduplicate_rows(spark, rows, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    df = local_frame(spark, [*rows, *rows[::7], *[rows[5]] * 1500], SCHEMA)
    amounts = {"amount": F.col("amount")}
    totals_df = segment_totals(
        df, ["team"], key_order(), amounts, equal_count_band_rule(7), has_copies=True
    )

    sizes, sums = Counter(), Counter()
    for team, members in group_by_team(rows).items():
        for index, member in enumerate(members):
            band = team, index * min(7, len(members)) // len(members) + 1
            sizes[band] += 1
            sums[band] += member[3]
    actual = {
        (row.team, row.segment): (row.rows, row.amount) for row in totals_df.collect()
    }
    assert actual == {band: (sizes[band], sums[band]) for band in sizes}


def test_empty_input_preserves_columns(spark):
    df = local_frame(spark, [], SCHEMA)
    positions_df = OrderedGroups.of(df, [], key_order()).with_positions().to_frame()
    totals_df = segment_totals(df, [], key_order(), {}, equal_count_band_rule(2))
    assert (positions_df.count(), totals_df.count()) == (0, 0)
    assert positions_df.columns == [*df.columns, "position", "group_size"]


def test_ranges_are_balanced_despite_tied_keys(spark, rows):
    df = local_frame(spark, rows, SCHEMA)
    boundaries = ranges.sample_range_boundaries(df, key_order(), len(rows), ranges=20)
    sizes = (
        ranges.with_range_index(df, "range", key_order(), boundaries)
        .groupBy("range")
        .count()
    )
    assert max(row["count"] for row in sizes.collect()) < 2.5 * len(rows) / 20


def test_multilevel_partitioning_keeps_ranges_small_and_ranks_exact(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(ranges, "MAX_RANGES", 4)
    monkeypatch.setattr(ranges, "ROWS_PER_RANGE", 50)
    df = local_frame(spark, rows, SCHEMA)
    sizes = (
        ranges.RangeBoundaries.of(df, key_order())
        .place(df, "range")
        .groupBy("range")
        .count()
    )
    assert max(row["count"] for row in sizes.collect()) < 2.5 * 50

    ranked_df = OrderedGroups.of(df, ["team"], key_order()).with_positions().to_frame()
    expected = {
        row[2]: n
        for team in group_by_team(rows).values()
        for n, row in enumerate(team, start=1)
    }
    assert dict(ranked_df.select("id", "position").collect()) == expected


def test_range_index_works_as_join_key_at_max_ranges(spark):
    boundaries = [(3 * index,) for index in range(ranges.MAX_RANGES - 1)]
    keys_df = spark.range(-5, 3 * ranges.MAX_RANGES + 5, 101)
    indexed_df = ranges.with_range_index(keys_df, "range", [F.col("id")], boundaries)
    joined_df = indexed_df.join(
        indexed_df.groupBy("range").count().hint("merge"), "range"
    )
    actual = {row.id: row.range for row in joined_df.collect()}
    assert len(actual) == keys_df.count()
    assert actual == {key: bisect_right(boundaries, (key,)) for key in actual}
