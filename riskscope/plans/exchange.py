"""CSV and JSON exports for downstream tools. Each query reads back and returns its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.operators.metrics import score_summary
from riskscope.plans.inputs import PER_MODEL, with_employee_columns
from riskscope.schema import (
    EMPLOYEE_ID,
    LABEL,
    MODEL_ID,
    SCORE,
    SCORE_ID,
    SNAPSHOT_DATE,
)
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.outputs import Outputs
from riskscope.sources.tables import read_cases, read_table, deduplicate_scores

# Snapshot columns exported with each prediction.
CONTEXT_COLUMNS = ("department", "location", "performance_score", "commute_minutes")


def result_csv_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export all cases and their context columns losslessly to ``predictions`` as CSV."""
    cases = read_cases(spark, data_dir)
    enriched = with_employee_columns(
        cases, data_dir, settings, CONTEXT_COLUMNS, SNAPSHOT_DATE
    ).select(
        SCORE_ID, MODEL_ID, EMPLOYEE_ID, SNAPSHOT_DATE, *CONTEXT_COLUMNS, LABEL, SCORE
    )
    return Outputs(spark, output_dir, "result_csv_roundtrip").csv(
        "predictions", enriched
    )


def metrics_json_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a nested JSON document per registered model to ``models`` and return them flattened."""
    metadata_cols = (MODEL_ID, "study", "family", "settings")
    summary = score_summary(deduplicate_scores(read_cases(spark, data_dir)), PER_MODEL)
    metrics_struct = F.struct("row_count", "target_prevalence", "brier_score").alias(
        "metrics"
    )
    documents = (
        read_table(spark, data_dir, "model_registry")
        .join(summary, MODEL_ID, "left")
        .fillna({"row_count": 0})
        .select(*metadata_cols, metrics_struct)
    )
    exported = Outputs(spark, output_dir, "metrics_json_roundtrip").json(
        "models", documents
    )
    return exported.select(*metadata_cols, "metrics.*")
