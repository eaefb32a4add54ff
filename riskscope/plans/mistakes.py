"""Error analysis of the logged models at the operating threshold."""

from pyspark.sql import DataFrame, SparkSession

from riskscope.functions.outcomes import CONFUSION_COUNTS
from riskscope.operators import metrics, predictions
from riskscope.plans.inputs import PER_MODEL, with_employee_columns
from riskscope.schema import (
    EMPLOYEE_ID,
    FEATURES,
    LABEL,
    MODEL_ID,
    SCORE,
    SCORE_ID,
    SNAPSHOT_DATE,
)
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.tables import read_cases, deduplicate_scores


def error_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every case with its employee features, marked as correct or with its error type."""
    cases = read_cases(spark, data_dir)
    enriched = with_employee_columns(cases, data_dir, settings, FEATURES, SNAPSHOT_DATE)
    projected = enriched.select(
        SCORE_ID, MODEL_ID, EMPLOYEE_ID, SNAPSHOT_DATE, *FEATURES, LABEL, SCORE
    )
    return predictions.with_errors(projected, settings.operating_threshold)


def error_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each model's confusion matrix counts and total error count."""
    cases = read_cases(spark, data_dir)
    counts = metrics.threshold_metrics(
        cases, settings.operating_threshold, PER_MODEL, SCORE_ID
    )
    return counts.select(MODEL_ID, "row_count", *CONFUSION_COUNTS, "error_count")


def representative_errors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each model's five most confident errors per type and the five nearest the threshold."""
    cases = deduplicate_scores(read_cases(spark, data_dir), EMPLOYEE_ID)
    errors = predictions.with_errors(cases, settings.operating_threshold)
    return predictions.representative_errors(errors, SCORE_ID, PER_MODEL).select(
        MODEL_ID,
        "list_name",
        "rank",
        SCORE_ID,
        EMPLOYEE_ID,
        SCORE,
        "distance_from_threshold",
        "error_category",
    )
