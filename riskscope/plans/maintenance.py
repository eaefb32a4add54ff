"""Incremental merges of the update feed into the stored snapshot and score tables.

The first run into an output directory performs a full load. Later runs write only changed rows.
"""

from pyspark.sql import DataFrame, SparkSession

from riskscope.operators import merges
from riskscope.schema import EMPLOYEE_ID, LABEL, MODEL_ID, SCORE_ID, UPDATE_ID
from riskscope.session import run_concurrently
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.outputs import Outputs
from riskscope.sources.stored_table import StoredTable
from riskscope.sources.tables import read_table


def snapshot_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert corrections, outcomes and new employees into the stored ``snapshots`` table.

    Updates that violate the data contract are written to ``quarantine`` with the violated rule.
    """
    outputs = Outputs(spark, output_dir, "snapshot_upsert")
    updates = read_table(spark, data_dir, "snapshot_updates")
    base_snapshots = merges.as_stored_snapshots(
        read_table(spark, data_dir, "employee_snapshots")
    )
    path = outputs.path("snapshots")
    buckets = settings.table_buckets
    table = StoredTable(
        spark, path, base_snapshots.schema, [EMPLOYEE_ID], buckets=buckets
    )
    rejected = merges.rejected_updates(updates)
    quarantine = StoredTable(spark, outputs.path("quarantine"), rejected.schema)
    rejected = rejected.join(quarantine.read(), UPDATE_ID, "left_anti")

    def merge_updates() -> None:
        if not table.live_folders():
            table.commit(base_snapshots)
        table.commit(merges.snapshot_changes(table.read(), updates))

    run_concurrently(spark, merge_updates, lambda: quarantine.commit(rejected))
    return table.read().drop("updated_at")


def label_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill missing labels in the stored ``scores`` table from late-arriving outcomes."""
    raw_scores = read_table(spark, data_dir, "model_scores")
    updates = read_table(spark, data_dir, "snapshot_updates")
    path = Outputs(spark, output_dir, "label_backfill").path("scores")
    schema = merges.as_stored_scores(raw_scores).schema
    table = StoredTable(spark, path, schema, [SCORE_ID], buckets=settings.table_buckets)
    table.commit(merges.score_changes(table.read(), raw_scores, updates))
    return table.read().select(
        SCORE_ID, MODEL_ID, EMPLOYEE_ID, LABEL, "label_source", UPDATE_ID
    )
