"""Explanations of logged scores, based on per-slot SHAP values from an external explainer."""

from pyspark.sql import DataFrame, SparkSession

from riskscope.functions.outcomes import is_flagged
from riskscope.operators import attribution, effects, predictions
from riskscope.operators.features import FeatureSet
from riskscope.operators.joins import join_lookup
from riskscope.plans.inputs import (
    PER_MODEL,
    read_logged_contributions,
    read_logged_encoder,
)
from riskscope.schema import EMPLOYEE_ID, FEATURES, LABEL, MODEL_ID, SCORE, SCORE_ID
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.outputs import Outputs
from riskscope.sources.tables import read_cases, read_scores, read_snapshots, read_table

_SCORE_COLUMNS = (SCORE_ID, MODEL_ID, EMPLOYEE_ID, LABEL, SCORE)


def shap_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum slot SHAP values by raw feature. Write invalid rows to ``quarantine`` with a reason."""
    contributions = read_logged_contributions(spark, data_dir)
    reason = attribution.invalid_reason(len(read_logged_encoder(spark, data_dir).slots))
    attributions = read_table(spark, data_dir, "slot_attributions").withColumn(
        "reason", reason
    )
    invalid_rows = attributions.where("reason IS NOT NULL").dropDuplicates([SCORE_ID])
    Outputs(spark, output_dir, "shap_rollup").table("quarantine", invalid_rows)
    return attribution.to_long(contributions, FEATURES)


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean absolute SHAP value for each model with logged attributions."""
    return attribution.summarise_importance(
        read_logged_contributions(spark, data_dir), FEATURES, PER_MODEL
    )


def local_explanations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top five contributing features for each flagged score, labelled or not."""
    flagged = read_scores(spark, data_dir).where(
        is_flagged(settings.operating_threshold)
    )
    return attribution.explode_top_reasons(
        _join_contributions(flagged, data_dir).drop(LABEL), FEATURES
    )


def shap_values_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each explained case with its outcome and SHAP values to ``shap_values`` as CSV."""
    shap_values = _errors_with_contributions(spark, data_dir, settings).select(
        *_SCORE_COLUMNS, "predicted_class", "error_category", *FEATURES
    )
    return Outputs(spark, output_dir, "shap_values_table").csv(
        "shap_values", shap_values
    )


def exemplar_explanations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explain each model's two highest-risk cases and two most confident errors of each type."""
    errors = _errors_with_contributions(spark, data_dir, settings)
    examples = predictions.select_examples(errors, SCORE_ID, PER_MODEL).select(
        MODEL_ID,
        "example_type",
        "example_rank",
        SCORE_ID,
        EMPLOYEE_ID,
        SCORE,
        *FEATURES,
    )
    reasons = attribution.explode_top_reasons(examples, FEATURES)
    return reasons.drop("absolute_shap_value", "direction")


def error_drivers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank features per model and error category to identify what drives misclassifications."""
    group_cols = [MODEL_ID, "error_category"]
    ranked = attribution.summarise_importance(
        _errors_with_contributions(spark, data_dir, settings), FEATURES, group_cols
    )
    return ranked.selectExpr(
        *group_cols,
        "feature",
        "row_count AS record_count",
        "mean_signed_shap",
        "mean_abs_shap",
        "rank",
    )


def feature_effects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise which feature values raise or lower the scores of each explained model.

    Feature values come from the employee's current snapshot and are null if there is none.
    """
    contribution_cols = {name: f"{name}_contribution" for name in FEATURES}
    scores = read_scores(spark, data_dir)
    explained = _join_contributions(scores, data_dir).withColumnsRenamed(
        contribution_cols
    )
    employees = read_snapshots(spark, data_dir, settings).select(EMPLOYEE_ID, *FEATURES)
    enriched = join_lookup(
        explained, employees, [EMPLOYEE_ID], SCORE_ID, sample_from=scores
    )
    features = FeatureSet.of(employees.schema)
    return effects.feature_effects(
        enriched, features, contribution_cols, PER_MODEL, settings.bands
    )


def _join_contributions(score_log: DataFrame, data_dir: str) -> DataFrame:
    """Join SHAP values to scores. Deduplicating both by score ID avoids an extra join shuffle."""
    scores = score_log.select(*_SCORE_COLUMNS).dropDuplicates([SCORE_ID])
    return scores.join(
        read_logged_contributions(score_log.sparkSession, data_dir).drop(MODEL_ID),
        SCORE_ID,
    )


def _errors_with_contributions(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    cases = _join_contributions(read_cases(spark, data_dir), data_dir)
    return predictions.with_errors(cases, settings.operating_threshold)
