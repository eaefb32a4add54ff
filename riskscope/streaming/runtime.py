"""Helpers for streaming reads, deduplication and exactly-once query execution."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskscope.schema import TABLE_SCHEMAS
from riskscope.settings import Settings
from riskscope.sources import storage
from riskscope.sources.outputs import Outputs
from riskscope.sources.stored_table import StoredTable
from riskscope.sources.tables import table_path

# Defaults for queries started by this module. Values set on the session take precedence.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, settings: Settings
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    path = table_path(data_dir, name)
    if storage.is_file(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = storage.join(data_dir, f"{{{name}}}.parquet")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", settings.files_per_batch).parquet(path)


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by id, however late duplicates arrive. Only ids are kept in state.

    Unlike the batch version, streaming ``dropDuplicates`` shuffles every row, so a heavily
    duplicated id would overload one task. To limit this skew, each Arrow batch is deduplicated
    before the shuffle. All columns pass through Arrow, so keep the rows narrow.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[id_column].to_numpy(), return_index=True)[1]
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )


def filter_new_rows(batch: DataFrame, table: StoredTable, id_column: str) -> DataFrame:
    """Return one row per non-null id that is not yet in the table, with the table's columns.

    Duplicates are removed map-side first, and only stored ids in the batch's id range are read.
    """
    df = batch.where(F.isnotnull(id_column)).select(*table.schema.names)
    min_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
    existing = table.read().where(
        F.col(id_column).between(F.lit(min_id), F.lit(max_id))
    )
    new_rows = df.dropDuplicates([id_column]).join(existing, id_column, "left_anti")
    return new_rows.select(*table.schema.names)


def make_batch_committer(table: StoredTable) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that idempotently commits each batch to the table."""

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.commit(batch, batch_id):
            # The batch is already committed, but must still be evaluated to update the state store.
            batch.write.format("noop").mode("append").save()

    return commit_batch


def upsert_streaming_aggregate(
    aggregated: DataFrame,
    key: list[str],
    outputs: Outputs,
    name: str,
    settings: Settings,
) -> DataFrame:
    """Run a streaming aggregation, upsert its changed rows into a table, and return the table."""
    path = outputs.path(name)
    num_buckets = settings.table_buckets
    table = StoredTable(
        outputs.spark, path, aggregated.schema, key, buckets=num_buckets
    )
    writer = aggregated.writeStream.outputMode("update").foreachBatch(
        make_batch_committer(table)
    )
    run(writer, outputs, settings)
    return table.read()


def run(writer: DataStreamWriter, outputs: Outputs, settings: Settings) -> None:
    """Run a streaming query, resuming from its checkpoint in the ``progress`` directory."""
    if settings.poll_seconds:
        writer = writer.trigger(processingTime=f"{settings.poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    with _use_rocksdb_state_store(outputs.spark):
        query = writer.option("checkpointLocation", outputs.path("progress")).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB state store defaults.

    A query copies the session config on start, so the config can be restored right afterwards.
    """
    unset_keys = [key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
