"""Range partitioning by sort key, with roughly equal row counts per range at any scale.

Up to ``MAX_RANGES`` boundaries are embedded in the query plan as a literal. If those ranges would
be too large, each is subdivided using boundaries from a lookup table, which keeps ranges close to
``ROWS_PER_RANGE`` rows regardless of input size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscope.functions.values import constant_array
from riskscope.operators.joins import join_summary
from riskscope.session import core_count
from riskscope.sources.storage import checkpoint

ROWS_PER_RANGE = 1_000_000
RANGES_PER_CORE = 4
MAX_RANGES = 2_048
SAMPLES_PER_RANGE = 16


@dataclass(frozen=True)
class RangeBoundaries:
    """Boundaries of about ``count`` ranges: coarse ``cuts`` and optional ``finer`` subdivisions."""

    order: Sequence[Column]
    count: int
    cuts: Sequence[tuple]
    finer: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, order: Sequence[Column], min_ranges: int = 1) -> Self:
        """Sample boundaries from the ascending sort keys, with at least a few ranges per core."""
        row_count = df.count()
        ranges_for_cores = RANGES_PER_CORE * core_count(df.sparkSession)
        num_ranges = max(
            min(max(min_ranges, ranges_for_cores), MAX_RANGES),
            row_count // ROWS_PER_RANGE,
        )
        boundaries = sample_range_boundaries(df, order, row_count, num_ranges)
        if num_ranges <= MAX_RANGES:
            return cls(order, num_ranges, boundaries)
        sample = df.sample(
            fraction=min(1.0, num_ranges * SAMPLES_PER_RANGE / row_count), seed=1
        )
        keys = F.sort_array(F.collect_list(_key(order)))
        fine_boundaries = F.filter(
            keys, lambda _, index: (index + 1) % SAMPLES_PER_RANGE == 0
        )
        by_range = with_range_index(sample, "_coarse", order, boundaries).groupBy(
            "_coarse"
        )
        return cls(
            order,
            num_ranges,
            boundaries,
            checkpoint(by_range.agg(fine_boundaries.alias("_cuts"))),
        )

    def place(self, df: DataFrame, name: str) -> DataFrame:
        """Add the column ``name`` with each row's range index, which increases with the sort key."""
        if self.finer is None:
            return with_range_index(df, name, self.order, self.cuts)
        coarse = with_range_index(df, "_coarse", self.order, self.cuts)
        keyed = coarse.withColumn("_key", _key(self.order))
        with_boundaries = join_summary(
            keyed, self.finer, ["_coarse"], "_key", self.count
        )
        max_boundaries = self.finer.agg(F.max(F.size("_cuts"))).first()[0] or 0
        index = F.col("_coarse").cast("long") * (max_boundaries + 1) + F.col(name)
        return (
            _binary_search_boundaries(with_boundaries, name, max_boundaries)
            .withColumn(name, index)
            .drop("_coarse")
        )


def sample_range_boundaries(
    df: DataFrame, order: Sequence[Column], rows: int, ranges: int
) -> list[tuple]:
    """Sample ascending keys that split ``df`` into roughly equal ranges.

    ``rows`` is the row count of ``df``. The number of ``ranges`` is capped at ``MAX_RANGES``.
    """
    ranges = min(MAX_RANGES, ranges)
    if rows == 0 or ranges <= 1:
        return []
    fraction = min(1.0, ranges * SAMPLES_PER_RANGE / rows)
    sample = df.select(*order).sample(fraction=fraction, seed=0).collect()
    keys = sorted(tuple(key) for key in sample if None not in key)
    return (
        sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)})
        if keys
        else []
    )


def with_range_index(
    df: DataFrame, name: str, order: Sequence[Column], boundaries: Sequence[tuple]
) -> DataFrame:
    """Add the column ``name`` with the number of ascending boundaries at or below the row's key.

    The boundaries are embedded in the query plan as a single literal, so range assignment is
    deterministic across task retries.
    """
    keyed = df.withColumn("_key", _key(order))
    key_type = keyed.schema["_key"].dataType
    records = [
        dict(zip(key_type.names, boundary, strict=True)) for boundary in boundaries
    ]
    with_boundaries = keyed.withColumn(
        "_cuts", constant_array(records, key_type.simpleString())
    )
    return _binary_search_boundaries(with_boundaries, name, len(boundaries))


def _key(order: Sequence[Column]) -> Column:
    return F.struct(
        *(column.alias(f"key_{index}") for index, column in enumerate(order))
    )


def _binary_search_boundaries(
    df: DataFrame, name: str, max_boundaries: int
) -> DataFrame:
    """Binary search ``_cuts`` for ``_key``, using one projection per step to enable codegen."""
    df = df.withColumn(name, F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        next_index = f"{name} + {1 << bit}"
        df = df.withColumn(
            name,
            F.expr(f"if(get(_cuts, {next_index} - 1) <= _key, {next_index}, {name})"),
        )
    # The optimizer traces a join key back through projections, tripling the expression size at each
    # search step. It does not trace through generators, so explode acts as an optimization barrier.
    return df.drop("_key", "_cuts").withColumn(name, F.explode(F.array(name)))
