"""Streaming jobs over the unvalidated feed of snapshot updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.functions.outcomes import predicted_class
from riskscope.functions.values import is_false_or_null
from riskscope.models.store import load_serving_model_and_threshold
from riskscope.operators.contracts import first_violated_rule, row_rules
from riskscope.schema import EMPLOYEE_ID, SCORE, SNAPSHOT_DATE, UPDATE_ID
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.outputs import Outputs
from riskscope.sources.storage import cached
from riskscope.sources.stored_table import StoredTable
from riskscope.streaming import runtime

# Maps each row-level rule to the column that holds its daily violation count.
_VIOLATION_COUNTS = {
    "id_present": "missing_id",
    "binary_target": "bad_target",
    "engagement_range": "bad_engagement",
}


def stream_score_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each incoming update once with the saved model and append to the ``scores`` table.

    Updates that fail row-level validation go to ``quarantine`` with the first rule they violate.
    """
    outputs = Outputs(spark, output_dir, "stream_score_updates")
    model, threshold = load_serving_model_and_threshold(
        spark, data_dir, model_dir, settings
    )
    feed = runtime.stream_table(spark, data_dir, "snapshot_updates", settings)
    validated = feed.withColumn("broken_rule", first_violated_rule())

    def score_valid_updates(updates: DataFrame) -> DataFrame:
        prediction = predicted_class(threshold).alias("predicted_class")
        scored = model.score(updates.where("broken_rule IS NULL"))
        return scored.select(UPDATE_ID, EMPLOYEE_ID, SNAPSHOT_DATE, SCORE, prediction)

    scores = StoredTable(
        spark, outputs.path("scores"), score_valid_updates(validated).schema
    )
    quarantine = StoredTable(spark, outputs.path("quarantine"), validated.schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as updates:
            rejected = updates.where("broken_rule IS NOT NULL")
            for table, df in (
                (scores, score_valid_updates(updates)),
                (quarantine, rejected),
            ):
                table.commit(runtime.filter_new_rows(df, table, UPDATE_ID), batch_id)

    runtime.run(validated.writeStream.foreachBatch(process_batch), outputs, settings)
    return scores.read()


def stream_contract_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count delivered rows, distinct updates and rule violations per day in ``daily_counts``."""
    feed = runtime.stream_table(spark, data_dir, "snapshot_updates", settings)
    violations = {
        _VIOLATION_COUNTS[rule]: is_false_or_null(check)
        for rule, check in row_rules().items()
    }
    deliveries = feed.select(
        UPDATE_ID,
        F.to_date("updated_at").alias("update_day"),
        *(is_violated.alias(name) for name, is_violated in violations.items()),
        first_violated_rule().isNull().alias("accepted"),
    )

    # Union distinct updates with a date-only row per delivery, so one aggregation counts both.
    updates = runtime.deduplicate_stream(deliveries, UPDATE_ID)
    combined = updates.unionByName(
        deliveries.select("update_day"), allowMissingColumns=True
    )
    daily_counts = combined.groupBy("update_day").agg(
        F.count_if(F.isnull(UPDATE_ID)).alias("delivered_rows"),
        F.count(UPDATE_ID).alias("distinct_updates"),
        *(F.count_if(name).alias(name) for name in violations),
        F.count_if("accepted").alias("accepted_updates"),
    )
    outputs = Outputs(spark, output_dir, "stream_contract_monitor")
    return runtime.upsert_streaming_aggregate(
        daily_counts, ["update_day"], outputs, "daily_counts", settings
    )
