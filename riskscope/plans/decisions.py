"""Threshold and model selection, using only logged cases from the validation period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.operators import locks, thresholds
from riskscope.plans.inputs import PER_MODEL
from riskscope.schema import MODEL_ID, SCORE_ID
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.outputs import Outputs
from riskscope.sources.storage import checkpoint
from riskscope.sources.tables import read_cases, read_table


def threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's classification metrics at every threshold in the grid."""
    cases = read_cases(spark, data_dir, settings.validation)
    return thresholds.sweep_thresholds(
        cases, settings.threshold_grid, PER_MODEL, SCORE_ID
    ).selectExpr(
        MODEL_ID,
        "threshold",
        *thresholds.TRADE_OFF_COLUMNS,
        "recall AS positive_capture_rate"
    )


def select_threshold(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the grid threshold that maximises F1 for each model."""
    return thresholds.best_threshold(
        threshold_sweep(spark, data_dir, settings), PER_MODEL
    )


def exhaustive_threshold(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Search all distinct scores for the best threshold and compare its F1 with the grid's best."""
    cases = read_cases(spark, data_dir, settings.validation)
    sweep = thresholds.sweep_distinct_scores(cases, PER_MODEL, SCORE_ID).select(
        MODEL_ID,
        "threshold",
        "precision",
        "recall",
        "f1",
        "predicted_positive_count",
        "thresholds_tried",
    )
    grid_f1 = select_threshold(spark, data_dir, settings).selectExpr(
        MODEL_ID, "f1 AS grid_f1"
    )
    return thresholds.best_threshold(sweep, PER_MODEL).join(grid_f1, MODEL_ID)


def cost_threshold(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select each model's threshold to minimise misclassification cost within a capacity limit.

    F1 ignores both cost and capacity. ``miss_cost`` is the cost of a false negative relative to a
    false positive, and ``capacity`` is the maximum fraction of cases that may be flagged.
    """
    cases = read_cases(spark, data_dir, settings.validation)
    sweep = thresholds.sweep_distinct_scores(cases, PER_MODEL, SCORE_ID)
    best_thresholds = thresholds.min_cost_threshold(
        sweep, settings.miss_cost, settings.capacity, PER_MODEL
    )
    return best_thresholds.select(
        MODEL_ID,
        "threshold",
        "row_count",
        "predicted_positive_count",
        "precision",
        "recall",
        "cost",
        "cost_of_no_action",
    )


def select_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select each study's model and threshold, and write the decisions to ``locks`` as JSON."""
    registry = read_table(spark, data_dir, "model_registry")
    candidates = select_threshold(spark, data_dir, settings).join(registry, MODEL_ID)
    candidate_f1 = candidates.select("study", MODEL_ID, "family", "threshold", "f1")
    best_models = checkpoint(
        thresholds.best_model(candidate_f1, "family", MODEL_ID, by=["study"])
    )
    model_label = F.concat_ws(", ", "family", "study")
    lock_records = locks.build_lock_records(
        best_models, model_label, MODEL_ID, "study", "family"
    )
    Outputs(spark, output_dir, "select_model").json("locks", lock_records)
    return best_models
