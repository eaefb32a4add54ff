"""Batch inference and explanations using a saved model, without any training.

The model is loaded from ``model_dir`` or, by default, from the slot and tree tables. Rows are
classified at its locked threshold, falling back to ``operating_threshold`` if it has none.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.functions.outcomes import predicted_class
from riskscope.functions.values import constant_array
from riskscope.models import shapley, shuffling
from riskscope.models.boosting import BoostedTrees
from riskscope.models.store import (
    load_serving_model_and_threshold,
    load_serving_model,
    load_serving_trees,
)
from riskscope.operators import attribution, importance, metrics, quantiles, subgroups
from riskscope.operators.features import FeatureSet
from riskscope.operators.predictions import with_predictions
from riskscope.operators.splits import assign_split
from riskscope.schema import EMPLOYEE_ID, LABEL, SCORE, SNAPSHOT_DATE, TARGET
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.outputs import Outputs
from riskscope.sources.storage import checkpoint
from riskscope.sources.tables import labelled, read_snapshots


def batch_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Score and classify all employees, and write the results to the ``scores`` table."""
    model, threshold = load_serving_model_and_threshold(
        spark, data_dir, model_dir, settings
    )
    snapshots = read_snapshots(spark, data_dir, settings)
    if isinstance(model, BoostedTrees):
        scored = model.with_log_odds(snapshots)
    else:
        scored = model.score(snapshots).withColumn(
            "log_odds", F.ln(SCORE) - F.log1p(-F.col(SCORE))
        )
    prediction = predicted_class(threshold).alias("predicted_class")
    scores = scored.select(EMPLOYEE_ID, SNAPSHOT_DATE, "log_odds", SCORE, prediction)
    return Outputs(spark, output_dir, "batch_score").table("scores", scores)


def predictions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each test-period employee's score, predicted class and label (null if unknown)."""
    test = read_snapshots(spark, data_dir, settings).where(settings.test.holds())
    model, threshold = load_serving_model_and_threshold(
        spark, data_dir, model_dir, settings
    )
    scored = model.score(test)
    scores = scored.select(
        EMPLOYEE_ID, SNAPSHOT_DATE, F.col(TARGET).alias(LABEL), SCORE
    )
    return with_predictions(scores, threshold)


def score_percentiles(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute exact score percentiles per split to detect score drift."""
    snapshots = read_snapshots(spark, data_dir, settings)
    scored = load_serving_model(spark, data_dir, model_dir, settings).score(snapshots)
    scores = checkpoint(
        scored.select(assign_split(settings.periods).alias("split"), SCORE)
    )
    return quantiles.percentiles(scores, SCORE, by=["split"])


def score_by_class(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the mean score per class and split. A larger gap means better class separation."""
    snapshots = read_snapshots(spark, data_dir, settings)
    labelled_rows = labelled(snapshots).withColumn(
        "split", assign_split(settings.periods)
    )
    scored = load_serving_model(spark, data_dir, model_dir, settings).score(
        labelled_rows
    )
    summary = metrics.score_summary(scored, ["split"])
    return summary.select(
        "split", "row_count", "mean_positive_score", "mean_negative_score"
    )


def multi_subgroup_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute validation metrics per categorical feature value meeting ``minimum_group_size``."""
    snapshots = read_snapshots(spark, data_dir, settings)
    categorical_cols = FeatureSet.of(snapshots.schema).text
    model, threshold = load_serving_model_and_threshold(
        spark, data_dir, model_dir, settings
    )
    scored = model.score(labelled(snapshots, settings.validation)).select(
        *categorical_cols, LABEL, SCORE
    )
    return subgroups.subgroup_metrics(
        checkpoint(scored), categorical_cols, threshold, settings.minimum_group_size
    )


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank features by the drop in validation average precision when each is permuted."""
    snapshots = read_snapshots(spark, data_dir, settings)
    ranked = shuffling.permutation_importance(
        labelled(snapshots, settings.validation),
        load_serving_model(spark, data_dir, model_dir, settings),
        FeatureSet.of(snapshots.schema).names,
        settings,
    )
    return ranked.withColumnRenamed("baseline", "baseline_pr_auc")


def tree_shap(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute exact SHAP values per validation row for the slots used in tree splits."""
    model = load_serving_trees(spark, data_dir, model_dir, settings)
    validation = read_snapshots(spark, data_dir, settings).where(
        settings.validation.holds()
    )
    used_slots = [
        {"slot": i, "feature": model.encoder.slots[i].feature}
        for i in model.tested_slots
    ]
    slot_info = F.get(
        constant_array(used_slots, "struct<slot: bigint, feature: string>"),
        F.col("place"),
    )
    return (
        shapley.with_slot_contributions(validation, model, settings)
        .select(
            EMPLOYEE_ID,
            F.posexplode(attribution.SLOT_VALUES).alias("place", "shap_value"),
        )
        .withColumns(
            {"origin": slot_info, "base_value": F.lit(shapley.base_value(model))}
        )
        .select(EMPLOYEE_ID, "origin.*", "shap_value", "base_value")
    )


def top_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the most important raw features on the validation set, using exact SHAP values."""
    validation = read_snapshots(spark, data_dir, settings).where(
        settings.validation.holds()
    )
    features = FeatureSet.of(validation.schema).names
    model = load_serving_model(spark, data_dir, model_dir, settings)
    contributions = shapley.with_contributions(validation, model, features, settings)
    ranked = attribution.summarise_importance(contributions, features)
    return importance.top_ranked(ranked, settings.top_features).drop("row_count")
