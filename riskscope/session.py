"""SparkSession setup, with partitioning and concurrency helpers."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Performance tuning only: these settings do not affect job results.
SPARK_TUNING_CONF = {
    # HotSpot does not JIT-compile larger methods, so very wide stages run faster when split up.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let stages that generate identical code share one compiled class, and keep it cached.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Skip the shuffle up to this row count. Partitions target at most ten times this many rows.
FEW_ROWS = 50_000

# Minimum distinct keys per task for hash partitioning to keep skew within a few percent.
KEYS_PER_BALANCED_TASK = 5_000


def start_session(
    app_name: str, master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SPARK_TUNING_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def core_count(spark: SparkSession) -> int:
    """Return the session's default parallelism, used as the number of available cores."""
    return spark.sparkContext.defaultParallelism


def task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return the task count needed to stay within ``rows_per_task``, with at least one per core."""
    return max(core_count(spark), -(-rows // rows_per_task))


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Ensure a batch DataFrame has at least one partition per core before costly per-row work."""
    num_cores = core_count(rows.sparkSession)
    if rows.isStreaming or rows.rdd.getNumPartitions() > num_cores:
        return rows
    return rows.repartition(num_cores)


def repartition_evenly(rows: DataFrame, unique_key: str | None = None) -> DataFrame:
    """Rebalance a filtered DataFrame across all cores before costly per-row work.

    Tables tend to be stored by date, so filtering to one period leaves data in only a few
    partitions. This triggers a count, so the input should be cheap to read. Round-robin
    repartitioning makes those few tasks sort their rows first; hash partitioning on ``unique_key``
    avoids that sort.
    """
    row_count = rows.count()
    if row_count <= FEW_ROWS:
        return rows
    num_partitions = task_count(rows.sparkSession, row_count, 10 * FEW_ROWS)
    if unique_key and row_count >= num_partitions * KEYS_PER_BALANCED_TASK:
        return rows.repartition(num_partitions, unique_key)
    return rows.repartition(num_partitions)


def run_concurrently[T](
    spark: SparkSession, *actions: Callable[[], T], at_once: int | None = None
) -> list[T]:
    """Run independent Spark actions concurrently so that small stages do not leave cores idle."""
    with ThreadPoolExecutor(max_workers=at_once or max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
