"""Content fingerprints for detecting changes to a table without storing a copy of it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fingerprint(df: DataFrame) -> str:
    """Return the row count and a 64-bit checksum, independent of row order and partitioning.

    The checksum is a sum of row hashes, so each task emits a single partial sum. It detects
    accidental changes but does not protect against deliberate tampering.
    """
    # xxhash64 skips nulls, so include null flags to distinguish which column is null.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(38, 0)"))
    ).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"
