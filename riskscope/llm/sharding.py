"""Sharding of records, balanced by byte size, using a fixed set of virtual slots.

Each record hashes to one of thousands of slots, and a small versioned map assigns each slot to a
shard. When the data or the shard count changes, the map is updated incrementally and only records
in reassigned slots have to move. All per-record work uses Spark's built-in functions.

Records with the same group key, such as identical texts, share a slot. Groups large enough to skew
the shards are listed in the map and distributed by record id instead.
"""

import heapq
import json
import re
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskscope.errors import SettingsError
from riskscope.sources import storage

SLOTS = 8_192
MAX_SLOTS = 1 << 18

# Groups larger than the mean shard size divided by this value are distributed by record id.
_HEAVY_GROUP_DIVISOR = 4


@dataclass(frozen=True)
class ShardingColumns:
    """Column names for a record's id, byte size (null counts as 0) and group key (default: id)."""

    id: str = "doc_id"
    size: str = "size"
    group: str | None = None

    def group_hash(self) -> Column:
        """Return the hash of a record's group key."""
        return F.xxhash64(self.group or self.id)

    def bytes(self) -> Column:
        """Return an aggregate expression for the total size in bytes."""
        return F.coalesce(F.sum(F.col(self.size).cast("long")), F.lit(0)).alias("bytes")


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping, with the hashes of groups distributed by record id."""

    version: int
    shards: int
    shard_of_slot: list[int]
    spread_groups: list[int]

    def slot(self, columns: ShardingColumns) -> Column:
        """Return a record's virtual slot."""
        group_hash = columns.group_hash()
        key = F.when(
            group_hash.isin(self.spread_groups), F.xxhash64(columns.id)
        ).otherwise(group_hash)
        return F.pmod(key, F.lit(len(self.shard_of_slot))).cast("int")

    def shard(self, slot: Column) -> Column:
        """Look up the shard a slot is assigned to."""
        return F.from_json(F.lit(json.dumps(self.shard_of_slot)), "array<int>")[slot]

    def moved_slots(self, previous: Self) -> list[int]:
        """Return the slots reassigned to a different shard since ``previous``."""
        pairs = zip(previous.shard_of_slot, self.shard_of_slot, strict=True)
        return [
            slot
            for slot, (old_shard, new_shard) in enumerate(pairs)
            if old_shard != new_shard
        ]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save this version to ``folder``. Existing versions are never overwritten."""
        storage.publish_text(
            spark, _slot_map_path(folder, self.version), json.dumps(asdict(self))
        )
        if self.load(spark, folder, self.version) != self:
            raise SettingsError(f"{folder} already has another version {self.version}")

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> Self | None:
        """Load the given version, or by default the latest (``None`` if the folder has no map)."""
        if version is None:
            matches = [
                re.fullmatch(r"v(\d+)\.json", n)
                for n in storage.list_names(spark, folder)
            ]
            if not any(matches):
                return None
            version = max(int(match[1]) for match in matches if match)
        return cls(
            **json.loads(storage.read_text(spark, _slot_map_path(folder, version)))
        )


def balance_shards(
    records: DataFrame,
    n_shards: int,
    map_folder: str,
    columns: ShardingColumns = ShardingColumns(),
    n_slots: int = SLOTS,
    tolerance: float = 0.01,
) -> SlotMap:
    """Create or update the slot map in ``map_folder`` to balance the records across shards.

    Slots are moved until shard sizes differ by at most ``tolerance`` times the mean, or no move
    improves the balance. A new version is saved only if the map changed. ``n_slots`` is fixed by
    the first version.
    """
    spark = records.sparkSession
    previous = SlotMap.load(spark, map_folder) or SlotMap(
        0, 0, [n_shards] * n_slots, []
    )
    if not 1 <= n_shards <= len(previous.shard_of_slot) <= MAX_SLOTS:
        raise SettingsError(
            f"need a shard or more, a slot for each, and {MAX_SLOTS} slots at most"
        )

    candidate = replace(
        previous,
        shards=n_shards,
        spread_groups=_find_heavy_groups(records, n_shards, columns),
    )
    weights = [0] * len(candidate.shard_of_slot)
    for slot, size in (
        records.groupBy(candidate.slot(columns)).agg(columns.bytes()).collect()
    ):
        weights[slot] = size
    candidate = replace(
        candidate,
        shard_of_slot=rebalance(candidate.shard_of_slot, weights, n_shards, tolerance),
    )
    if candidate == previous:
        return previous
    updated = replace(candidate, version=previous.version + 1)
    updated.save(spark, map_folder)
    return updated


def assign_shards(
    records: DataFrame, slot_map: SlotMap, columns: ShardingColumns = ShardingColumns()
) -> DataFrame:
    """Add each record's ``virtual_slot``, ``shard`` and zero-based ``position`` in that shard.

    Null ids and group keys hash like any other value, and duplicate rows get adjacent positions.
    Every row is returned; the added columns replace any of the same name. The input is read more
    than once, so checkpoint it first if it is expensive to compute.
    """
    passthrough_columns = records.drop("virtual_slot", "shard", "position").columns
    slotted = records.select(
        F.struct(
            *(
                F.col("`" + name.replace("`", "``") + "`")
                for name in passthrough_columns
            )
        ).alias("record"),
        slot_map.slot(columns).alias("virtual_slot"),
        F.col(columns.id).alias("id"),
    )

    # Salt each slot into buckets ("runs") of about the mean slot size and number rows per bucket.
    # There are at most twice as many buckets as slots, regardless of the record count.
    slot_counts = slotted.groupBy("virtual_slot").count()
    mean_count = F.sum("count").over(Window.partitionBy(F.lit(0))) / len(
        slot_map.shard_of_slot
    )
    buckets_per_slot = slot_counts.select(
        "virtual_slot", F.ceil(F.col("count") / mean_count).alias("runs")
    )
    slotted = slotted.join(F.broadcast(buckets_per_slot), "virtual_slot").withColumn(
        "run", F.pmod(F.xxhash64(F.lit("run"), "id"), F.col("runs"))
    )
    buckets = slotted.groupBy("virtual_slot", "run").count()
    shard_window = Window.partitionBy("shard").orderBy("virtual_slot", "run")
    buckets = buckets.withColumn(
        "shard", slot_map.shard(F.col("virtual_slot"))
    ).withColumn("before", F.sum("count").over(shard_window) - F.col("count"))
    row_number = F.row_number().over(
        Window.partitionBy("virtual_slot", "run").orderBy("id")
    )
    return slotted.join(F.broadcast(buckets), ["virtual_slot", "run"]).select(
        "record.*",
        "virtual_slot",
        "shard",
        (F.col("before") + row_number - 1).alias("position"),
    )


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write assigned records to a new Parquet table partitioned by shard."""
    partitioned = assigned.repartitionByRange("shard", "position")
    partitioned.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(folder)


def rebalance(
    assignments: list[int], weights: list[int], n_shards: int, tolerance: float
) -> list[int]:
    """Assign slots that have no valid shard, then greedily balance shard loads with few moves."""
    shard_slots: list[set[int]] = [set() for _ in range(n_shards)]
    unassigned = []
    for slot, shard in enumerate(assignments):
        (shard_slots[shard].add if shard < n_shards else unassigned.append)(slot)
    loads = [sum(weights[slot] for slot in slots) for slots in shard_slots]

    # Assign the largest slots first, each to the least-loaded shard. Balance empty slots by
    # count, so that future records are spread evenly too.
    unassigned.sort(key=lambda slot: -weights[slot])
    for is_nonempty, load_fn in (
        (True, loads.__getitem__),
        (False, lambda i: len(shard_slots[i])),
    ):
        heap = sorted((load_fn(shard), shard) for shard in range(n_shards))
        for slot in unassigned:
            if (weights[slot] > 0) == is_nonempty:
                shard = heap[0][1]
                shard_slots[shard].add(slot)
                loads[shard] += weights[slot]
                heapq.heapreplace(heap, (load_fn(shard), shard))

    while move := _find_best_move(
        shard_slots, loads, weights, tolerance * sum(loads) / n_shards
    ):
        slot, source, target = move
        shard_slots[source].remove(slot)
        shard_slots[target].add(slot)
        loads[source] -= weights[slot]
        loads[target] += weights[slot]
    slot_to_shard = {
        slot: shard for shard, slots in enumerate(shard_slots) for slot in slots
    }
    return [slot_to_shard[slot] for slot in range(len(assignments))]


def _find_best_move(
    shard_slots: list[set[int]],
    loads: list[int],
    weights: list[int],
    allowed_gap: float,
) -> tuple[int, int, int] | None:
    """Return the ``(slot, source, target)`` move that best balances two shards, or ``None``.

    The target is the least-loaded shard. The source is the most-loaded shard with a slot whose
    move would narrow the gap between them.
    """
    target, *sources = sorted(range(len(loads)), key=loads.__getitem__)
    for source in reversed(sources):
        gap = loads[source] - loads[target]
        if gap <= allowed_gap:
            break
        if candidates := [
            slot for slot in shard_slots[source] if 0 < weights[slot] < gap
        ]:
            return (
                min(candidates, key=lambda slot: (abs(2 * weights[slot] - gap), slot)),
                source,
                target,
            )
    return None


def _find_heavy_groups(
    records: DataFrame, n_shards: int, columns: ShardingColumns
) -> list[int]:
    """Return the hashes of groups large enough to be distributed by record id.

    Fewer than ``_HEAVY_GROUP_DIVISOR * n_shards`` groups can exceed the size threshold.
    """
    if columns.group is None:
        return []
    max_groups = _HEAVY_GROUP_DIVISOR * n_shards
    threshold = records.agg(columns.bytes()).first()[0] / max_groups
    group_sizes = records.groupBy(columns.group_hash().alias("hash")).agg(
        columns.bytes()
    )
    heavy_groups = group_sizes.where(F.col("bytes") > threshold).orderBy("hash")
    return [row.hash for row in heavy_groups.take(max_groups)]


def _slot_map_path(folder: str, version: int) -> str:
    return storage.join(folder, f"v{version:06d}.json")
