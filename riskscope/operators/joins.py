"""Skew-resistant joins using broadcasting and hot-key salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscope.sources.storage import checkpoint

SAMPLE_FRACTION = 0.001
HOT_KEY_ROWS = 10_000
MAX_BROADCAST_ROWS = 100_000

# Size salt buckets at a fraction of the hot-key threshold, so a few in one task cause no skew.
_SALT_BUCKETS_PER_LIMIT = 4


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it is small; else return it as is."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def hot_keys(frame: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Return each hot key's hash (``key``) and salt bucket count (``lanes``), or ``None`` if none.

    The bucket count is proportional to the key's row count. The hot-key threshold is about
    ``HOT_KEY_ROWS`` rows, or 0.002% of a table with billions of rows, which keeps the result
    small enough to broadcast.
    """
    sampled = frame.sample(fraction=SAMPLE_FRACTION, seed=0).select(
        F.xxhash64(*on).alias("key")
    )
    counts = sampled.groupBy("key").count()
    total, max_count = counts.agg(F.sum("count"), F.max("count")).first()
    limit = max(HOT_KEY_ROWS * SAMPLE_FRACTION, 2 * (total or 0) / MAX_BROADCAST_ROWS)
    if (max_count or 0) < limit:
        return None
    num_salts = (
        F.ceil(F.col("count") * _SALT_BUCKETS_PER_LIMIT / limit)
        .cast("int")
        .alias("lanes")
    )
    skewed_keys = counts.where(F.col("count") >= limit).select("key", num_salts)
    return broadcast_if_small(checkpoint(skewed_keys))


def salt_from_id(id_column: str, num_salts: Column) -> Column:
    """Derive a row's salt from its id, so that it is deterministic across task retries."""
    return F.pmod(F.hash(id_column), num_salts)


def explode_salts(num_salts: Column) -> Column:
    """Replicate a row once per salt value of its key."""
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    id_column: str,
    has_copies: bool = False,
    sample_from: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Left-join facts to a lookup table of any size that has at most one row per join key.

    Facts with a hot key are salted, and only the lookup rows for those keys are replicated.
    ``has_copies`` deduplicates the facts; duplicates share a join key, so this reuses the join's
    shuffle unless a key is hot. ``tasks`` sets an explicit partition count, overriding adaptive
    query execution, which sizes partitions by compressed bytes.
    """
    skewed_keys = hot_keys(facts if sample_from is None else sample_from, on)
    if skewed_keys is None:
        if tasks:
            facts = facts.repartition(tasks, *on)
            lookup = lookup.repartition(tasks, *on)
        elif has_copies:
            facts = facts.repartition(*on)
        return (facts.distinct() if has_copies else facts).join(
            lookup, list(on), "left"
        )
    deduplicated = facts.distinct() if has_copies else facts
    keys = [*on, "_lane"]
    salted, replicated = _salt_join_sides(
        deduplicated, lookup, on, id_column, skewed_keys, "_lane"
    )
    if tasks:
        salted = salted.repartition(tasks, *keys)
        replicated = replicated.repartition(tasks, *keys)
    return salted.join(replicated, keys, "left").drop("_lane")


def join_summary(
    facts: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    id_column: str,
    summary_rows: int,
) -> DataFrame:
    """Left-join facts to per-group aggregates whose row count is supplied by the caller.

    A small summary is broadcast. A large one is checkpointed, in case it holds estimates that
    could change on recomputation, and goes through the salted join.
    """
    if summary_rows <= MAX_BROADCAST_ROWS:
        return facts.join(F.broadcast(summary), list(on), "left")
    return join_lookup(facts, checkpoint(summary), on, id_column)


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner-join two DataFrames that may both have many rows per join key.

    Where a key is hot on one side, those rows are salted and the other side's are replicated
    per salt value. Each matching pair still appears exactly once.
    """
    hot_left = hot_keys(left, on)
    hot_right = hot_keys(right, on)
    salt_columns = []
    if hot_left is not None:
        salt_columns.append("_left_lane")
        left, right = _salt_join_sides(
            left, right, on, left_id, hot_left, salt_columns[-1]
        )
    if hot_right is not None:
        salt_columns.append("_right_lane")
        right, left = _salt_join_sides(
            right, left, on, right_id, hot_right, salt_columns[-1]
        )
    return left.join(right, [*on, *salt_columns]).drop(*salt_columns)


def _salt_join_sides(
    salted: DataFrame,
    replicated: DataFrame,
    on: Sequence[str],
    id_column: str,
    skewed_keys: DataFrame,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_column`` to both sides of a join, salting one and replicating the other."""
    salt_counts = skewed_keys.toDF("_hot_key", "_hot_lanes")
    num_salts = F.coalesce("_hot_lanes", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_hot_key", F.xxhash64(*on)).join(
            salt_counts, "_hot_key", "left"
        )
        return joined.withColumn(salt_column, salt).drop(*salt_counts.columns)

    return add_salt(salted, salt_from_id(id_column, num_salts)), add_salt(
        replicated, explode_salts(num_salts)
    )
