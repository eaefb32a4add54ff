"""Deduplicated row counts for logs in which rows may be delivered more than once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from riskscope.schema import LABEL


def distinct_counts(df: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Return partial counts per key: distinct ids as ``rows`` and all rows as ``deliveries``.

    Rows that share an id are duplicates. Integer ids are packed into bitmaps of 64 consecutive ids,
    so sequential ids shuffle a small fraction of the rows that ``distinct`` would, and other ids
    shuffle no more rows than ``distinct``. Duplicates are combined map-side before the shuffle.
    """
    bucket, bit_mask = F.col(id_column), F.lit(1)
    if isinstance(df.schema[id_column].dataType, IntegralType):
        bucket = F.shiftright(id_column, 6)
        bit_mask = F.expr(f"shiftleft(1L, int({id_column} & 63))")
    bucket_counts = df.groupBy(*keys, bucket.alias("_block")).agg(
        F.bit_count(F.bit_or(bit_mask)).cast("long").alias("rows"),
        F.count("*").alias("deliveries"),
    )
    return bucket_counts.drop("_block")


def partial_class_counts(
    scored: DataFrame, keys: Sequence[str], once_per: str | None = None
) -> DataFrame:
    """Return partial counts of ``positives`` and ``negatives`` per key, for the caller to sum.

    Without ``once_per``, each input row yields one partial count and nothing is shuffled.
    """
    if once_per:
        partial_counts = distinct_counts(scored, [*keys, LABEL], once_per)
    else:
        partial_counts = scored.select(
            *keys, LABEL, F.lit(1).cast("long").alias("rows")
        )
    return partial_counts.select(
        *keys,
        F.expr(f"rows * bigint({LABEL}) AS positives"),
        F.expr(f"rows * (1 - bigint({LABEL})) AS negatives"),
    )


def class_counts(
    scored: DataFrame, keys: Sequence[str], once_per: str | None = None
) -> DataFrame:
    """Return one row per key with its total ``positives`` and ``negatives``."""
    sums = [F.sum(name).alias(name) for name in ("positives", "negatives")]
    return partial_class_counts(scored, keys, once_per).groupBy(*keys).agg(*sums)
