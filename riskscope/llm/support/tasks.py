"""Utilities for distributing text to Python tasks in size-bounded batches."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import riskscope
from riskscope.llm.support.arrays import run_bounds
from riskscope.session import core_count
from riskscope.sources import storage

BATCH_BYTES = 1 << 20
BLOCK_BYTES = 4 << 20

# Per-row overhead added to the text size, so that batches of empty texts are bounded too.
ROW_BYTES = 64

_shipped_to = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    if spark.sparkContext in _shipped_to:
        return
    root = Path(riskscope.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in root.rglob("*.py"):
            archive.writestr(
                module.relative_to(root.parent).as_posix(), module.read_bytes()
            )
    path = storage.join(
        storage.unique_folder_path(spark, "code"), f"riskscope-{uuid.uuid4().hex}.zip"
    )
    storage.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_to.add(spark.sparkContext)


def batch_slices(column: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Yield slices of about ``batch_bytes`` over a text or list column, never splitting a row."""
    is_list = pa.types.is_list(column.type)
    sizes = pc.list_value_length(column) if is_list else pc.binary_length(column)
    sizes = (
        sizes.fill_null(0).to_numpy().astype(np.int64) * (4 if is_list else 1)
        + ROW_BYTES
    )
    for start, end in pairwise(
        run_bounds((np.cumsum(sizes) - sizes) // batch_bytes).tolist()
    ):
        yield slice(start, end)


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], list],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to batches of ``source``.

    Only the source column leaves the JVM. Existing columns with the same names are replaced.
    """
    ship_package(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    output_cols = result_type.names

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in batch_slices(batch, batch_bytes):
                yield pa.StructArray.from_arrays(
                    compute(batch[batch_slice]), output_cols
                )

    # Mark as nondeterministic so that filtering on a result column does not run the UDF twice.
    compute_udf = F.arrow_udf(compute_batches, result_type).asNondeterministic()
    temp_col = f"result_{uuid.uuid4().hex}"
    computed = df.withColumn(temp_col, compute_udf(source)).drop(*output_cols)
    return computed.select("*", f"{temp_col}.*").drop(temp_col)


def quoted(name: str) -> Column:
    """Return a column reference, backtick-quoting the name to escape special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def estimate_text_bytes(df: DataFrame) -> int:
    """Estimate the total size of the ``text`` column in bytes, including per-row overhead."""
    row_size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    return df.agg(F.sum(row_size)).first()[0] or 0


def choose_group_count(spark: SparkSession, total: int, per_group: int) -> int:
    """Choose a group count that bounds group size while keeping all cores busy."""
    return max(
        -(-total // per_group), min(2 * core_count(spark), total * 16 // per_group), 1
    )


def hash_bucket(num_buckets: int, *key_cols: str | Column) -> Column:
    """Return each row's hash bucket. It depends only on the key, so is stable across retries."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(num_buckets))


def group_round_robin(df: DataFrame, group_id: Column) -> GroupedData:
    """Group rows by a zero-based id, assigning groups to shuffle partitions round-robin.

    Hash partitioning would cause skew, giving some tasks several times as many groups as others.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_group = df.withColumn("group", group_id.cast("int"))
    return with_group.repartitionById(num_partitions, "group").groupBy("group")


def hash_uniform(*key_cols: str | Column, seed: int = -1) -> Column:
    """Hash the key to a deterministic pseudo-random number in [0, 1)."""
    return hash_bucket(1 << 52, F.lit(seed), *key_cols) / float(1 << 52)


def bounded_sample(
    df: DataFrame, num_rows: int, max_rows: int, *key_cols: str
) -> DataFrame:
    """Sample up to ``max_rows`` of ``num_rows`` rows by key hash, keeping all rows if they fit."""
    oversampled = df.where(hash_uniform(*key_cols) * num_rows < 1.2 * max_rows + 50)
    return oversampled.orderBy(hash_uniform(*key_cols), *key_cols).limit(max_rows)
