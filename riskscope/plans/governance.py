"""Predictions at locked thresholds, holdout results and model cards for models with valid locks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.functions.values import constant_array, utc_now
from riskscope.models.store import software_versions
from riskscope.operators import lift, locks, metrics
from riskscope.operators.contracts import filter_two_class_groups
from riskscope.operators.copies import distinct_counts
from riskscope.operators.features import FeatureSet
from riskscope.operators.predictions import with_predictions
from riskscope.plans.inputs import PER_MODEL
from riskscope.schema import (
    EMPLOYEE_ID,
    MODEL_ID,
    SCORE_ID,
    SNAPSHOT_DATE,
    SNAPSHOT_SCHEMA,
)
from riskscope.session import run_concurrently
from riskscope.settings import DEFAULTS, Period, Settings
from riskscope.sources.outputs import Outputs
from riskscope.sources.storage import checkpoint
from riskscope.sources.stored_table import StoredTable
from riskscope.sources.tables import (
    read_cases,
    read_scores,
    read_table,
    deduplicate_scores,
)

_THRESHOLD = "operating_threshold"


def locked_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the scores of each model with a valid lock, using its locked threshold."""
    all_locks = read_table(spark, data_dir, "model_locks")
    return _flagged(
        locks.with_locked_threshold(read_scores(spark, data_dir), all_locks)
    )


def locked_holdout_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return a verdict for every lock and evaluate models with valid locks on the test period.

    Writes their predictions, metrics, confusion matrices, risk deciles and top risk groups. Test
    metrics are never computed for rejected locks, to prevent leakage into later model selection.
    """
    outputs = Outputs(spark, output_dir, "locked_holdout_evaluation")
    all_locks = read_table(spark, data_dir, "model_locks")
    locked_cases = locks.with_locked_threshold(
        read_cases(spark, data_dir, settings.test), all_locks
    )
    cases = outputs.table(
        "test_predictions", _flagged(filter_two_class_groups(locked_cases, MODEL_ID))
    )

    def write_metrics() -> DataFrame:
        model_metrics = _test_metrics(cases).select(MODEL_ID, *metrics.METRIC_COLUMNS)
        saved_metrics = outputs.json("test_metrics", model_metrics)
        outputs.csv(
            "test_confusion_matrix", metrics.confusion_cells(saved_metrics, PER_MODEL)
        )
        return saved_metrics

    def write_deciles() -> DataFrame:
        deciles = lift.risk_bands(cases, SCORE_ID, PER_MODEL, settings.bands)
        return outputs.csv("test_risk_deciles", deciles)

    def write_top_groups() -> DataFrame:
        groups = lift.top_risk_groups(
            cases, SCORE_ID, PER_MODEL, settings.top_fractions
        )
        return outputs.csv("test_top_risk", groups)

    test_metrics, _, _ = run_concurrently(
        spark, write_metrics, write_deciles, write_top_groups
    )
    status = F.when(F.isnull("row_count"), "too_few_classes").otherwise("evaluated")
    return all_locks.join(test_metrics, MODEL_ID, "left").select(
        MODEL_ID,
        F.coalesce(locks.lock_violation(), status).alias("verdict"),
        *metrics.METRIC_COLUMNS,
    )


def model_card(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert one reproducibility record per model with a valid lock into ``model_cards``.

    A card contains the selected model and threshold, allowed features, observed date ranges and
    test metrics. The table also stores each card's creation timestamp and software versions.
    """
    all_locks = read_table(spark, data_dir, "model_locks")
    valid_locks = locks.valid_locks(all_locks)
    allowed_features = FeatureSet.allowed_by(
        SNAPSHOT_SCHEMA, read_table(spark, data_dir, "feature_policy")
    )
    cards = valid_locks.join(
        read_table(spark, data_dir, "model_registry"), MODEL_ID, "left"
    ).select(
        MODEL_ID,
        "model_label",
        "study",
        "family",
        "settings",
        _THRESHOLD,
        "threshold_selected_on",
        constant_array(allowed_features.names, "string").alias("feature_list"),
    )

    cases = locks.with_locked_threshold(read_cases(spark, data_dir), all_locks)
    date_ranges = _observed_date_ranges(cases, [settings.validation, settings.test])
    test_metrics = _test_metrics(cases.where(settings.test.holds()), once_per=SCORE_ID)
    card_metrics = checkpoint(
        test_metrics.selectExpr(
            MODEL_ID,
            "roc_auc AS test_roc_auc",
            "brier_score AS test_brier_score",
            "f1 AS test_f1",
        )
    )
    cards = cards.join(date_ranges, MODEL_ID, "left").join(
        card_metrics, MODEL_ID, "left"
    )
    cards = cards.fillna(0, ["validation_rows", "test_rows"])

    versions = [
        F.lit(part) for entry in software_versions(spark).items() for part in entry
    ]
    card_records = cards.withColumns(
        {"created_at": utc_now(), "versions": F.create_map(*versions)}
    )
    path = Outputs(spark, output_dir, "model_card").path("model_cards")
    table = StoredTable(spark, path, card_records.schema, key=[MODEL_ID])
    table.commit(card_records)
    return table.read().join(valid_locks, MODEL_ID, "left_semi").select(*cards.columns)


def _flagged(locked_scores: DataFrame) -> DataFrame:
    scores = deduplicate_scores(locked_scores, EMPLOYEE_ID, SNAPSHOT_DATE, _THRESHOLD)
    score_cols = [name for name in scores.columns if name != _THRESHOLD]
    return with_predictions(scores.select(*score_cols, _THRESHOLD), F.col(_THRESHOLD))


def _test_metrics(cases: DataFrame, once_per: str | None = None) -> DataFrame:
    return metrics.evaluate(cases, F.col(_THRESHOLD), [MODEL_ID, _THRESHOLD], once_per)


def _observed_date_ranges(cases: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return each model's earliest and latest snapshot dates and case count for each period."""
    agg_exprs = []
    for period in periods:
        date_in_period = F.when(period.holds(), F.col(SNAPSHOT_DATE))
        agg_exprs += [
            F.min(date_in_period).alias(f"{period.name}_start"),
            F.max(date_in_period).alias(f"{period.name}_end"),
            F.sum(F.when(period.holds(), F.col("rows"))).alias(f"{period.name}_rows"),
        ]
    return (
        distinct_counts(cases, [MODEL_ID, SNAPSHOT_DATE], SCORE_ID)
        .groupBy(MODEL_ID)
        .agg(*agg_exprs)
    )
