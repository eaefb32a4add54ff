"""Tests that sharding balances load, co-locates groups and moves little data when rebalancing."""

import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from riskscope.errors import SettingsError
from riskscope.llm import sharding
from riskscope.llm.sharding import ShardingColumns, SlotMap
from riskscope.sources.local import local_frame
from tests.llm.support import with_conflicting_columns

SCHEMA = "doc_id long, size long, text string"
ROLES = ShardingColumns(group="text")


@pytest.fixture(scope="module")
def records(spark):
    """Build skewed records that include nulls and duplicates.

    One hot key holds a third of the bytes, and a third of the rows are tiny.
    """
    rng = random.Random(9)
    rows = [(n, rng.randint(1, 400), f"text {n // 3}") for n in range(3000)]
    rows += [(3000 + n, 100, "heavy") for n in range(3000)] + [
        (-n, 1, "") for n in range(3000)
    ]
    rows += [(None, None, None), (None, 5, "no id"), rows[0], rows[0]]
    return with_conflicting_columns(
        local_frame(spark, rows, SCHEMA), "shard", "count", "run"
    ).checkpoint()


def assert_balanced_shards(assigned_rows: list, n_shards: int) -> None:
    loads = Counter()
    positions_by_shard = defaultdict(list)
    for row in assigned_rows:
        loads[row.shard] += row.size or 0
        positions_by_shard[row.shard].append(row.position)
    assert sorted(loads) == list(range(n_shards))
    assert max(loads.values()) - min(loads.values()) <= 0.01 * loads.total() / n_shards
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_shards_are_balanced_and_only_hot_key_is_split(spark, records, tmp_path):
    slot_map = sharding.balance_shards(records, 8, str(tmp_path / "map"), ROLES)
    assigned_df = sharding.assign_shards(records, slot_map, ROLES)
    assigned_rows = assigned_df.collect()
    shards_by_text = defaultdict(set)
    for row in assigned_rows:
        shards_by_text[row.text].add(row.shard)

    assert len(assigned_rows) == records.count()
    assert_balanced_shards(assigned_rows, 8)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "heavy"
    ]
    plan = assigned_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)

    sharding.write_shards(
        assigned_df.select("doc_id", "shard", "position"), str(tmp_path / "out")
    )
    shard_df = spark.read.parquet(str(tmp_path / "out" / "shard=3"))
    assert shard_df.count() == sum(row.shard == 3 for row in assigned_rows)


def test_slot_map_is_rebalanced_and_versioned_when_shard_count_changes(
    spark, records, tmp_path
):
    map_dir = str(tmp_path)
    initial, unchanged, grown, shrunk = (
        sharding.balance_shards(records, n, map_dir, ROLES) for n in (8, 8, 9, 6)
    )
    assert [slot_map.version for slot_map in (initial, unchanged, grown, shrunk)] == [
        1,
        1,
        2,
        3,
    ]
    assert (SlotMap.load(spark, map_dir, 1), SlotMap.load(spark, map_dir)) == (
        initial,
        shrunk,
    )
    assert {grown.shard_of_slot[slot] for slot in grown.moved_slots(initial)} == {8}
    assert {grown.shard_of_slot[slot] for slot in shrunk.moved_slots(grown)} == {
        6,
        7,
        8,
    }
    for slot_map in (grown, shrunk):
        assert_balanced_shards(
            sharding.assign_shards(records, slot_map, ROLES).collect(), slot_map.shards
        )
    with pytest.raises(SettingsError, match="another version 1"):
        replace(initial, shards=5).save(spark, map_dir)


def test_empty_input_produces_uniform_slot_map(spark, tmp_path):
    empty_df = local_frame(spark, [], SCHEMA)
    slot_map = sharding.balance_shards(empty_df, 4, str(tmp_path), ROLES)
    assert set(Counter(slot_map.shard_of_slot).values()) == {sharding.SLOTS // 4}
    assert sharding.assign_shards(empty_df, slot_map, ROLES).isEmpty()
