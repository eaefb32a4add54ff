"""Streaming jobs over the score log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.functions.outcomes import (
    CONFUSION_COUNTS,
    is_binary,
    is_probability,
    predicted_class,
)
from riskscope.operators.locks import with_locked_threshold
from riskscope.operators.metrics import threshold_metrics
from riskscope.operators.picking import best_per_group
from riskscope.schema import EMPLOYEE_ID, LABEL, MODEL_ID, SCORE, SCORE_ID
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.outputs import Outputs
from riskscope.sources.stored_table import StoredTable
from riskscope.sources.tables import read_table
from riskscope.streaming import runtime


def stream_error_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain daily confusion counts in ``daily_errors`` for each model with a valid lock."""
    score_log = runtime.stream_table(spark, data_dir, "model_scores", settings)
    locks = read_table(spark, data_dir, "model_locks")
    scores = with_locked_threshold(
        score_log.where(is_binary() & is_probability()), locks
    )
    day = F.to_date("scored_at").alias("score_day")
    projected = scores.select(
        SCORE_ID, MODEL_ID, day, LABEL, SCORE, "operating_threshold"
    )

    key = [MODEL_ID, "score_day"]
    deduplicated = runtime.deduplicate_stream(projected, SCORE_ID)
    metrics = threshold_metrics(deduplicated, F.col("operating_threshold"), key)
    daily_errors = metrics.select(*key, "row_count", *CONFUSION_COUNTS, "error_count")
    outputs = Outputs(spark, output_dir, "stream_error_summary")
    return runtime.upsert_streaming_aggregate(
        daily_errors, key, outputs, "daily_errors", settings
    )


def stream_current_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the latest valid score for each model and employee into ``current_scores``.

    The table keeps the highest version of each key, so the query is stateless and unaffected by
    duplicates or arrival order.
    """
    score_log = runtime.stream_table(spark, data_dir, "model_scores", settings)
    key = [MODEL_ID, EMPLOYEE_ID]
    version = ["scored_at", SCORE_ID]
    prediction = predicted_class(settings.operating_threshold).alias("predicted_class")
    scores = score_log.where(is_probability()).select(
        *key, SCORE_ID, "scored_at", SCORE, prediction
    )

    outputs = Outputs(spark, output_dir, "stream_current_scores")
    path = outputs.path("current_scores")
    table = StoredTable(
        spark, path, scores.schema, key, version, settings.table_buckets
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.commit(best_per_group(batch, key, version), batch_id)

    runtime.run(scores.writeStream.foreachBatch(upsert_batch), outputs, settings)
    return table.read()
