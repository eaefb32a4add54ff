"""Threshold sweeps, and threshold and model selection by F1."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscope.functions.outcomes import (
    CONFUSION_COUNTS,
    confusion_counts,
    confusion_rates,
)
from riskscope.operators.copies import class_counts
from riskscope.operators.metrics import score_levels
from riskscope.operators.picking import best_per_group
from riskscope.operators.ranges import with_range_index
from riskscope.schema import SCORE
from riskscope.settings import validate_fractions, validate_thresholds

# Classification metrics reported for each threshold.
TRADE_OFF_COLUMNS = (
    "predicted_positive_count",
    "predicted_positive_rate",
    "precision",
    "recall",
    "f1",
    *CONFUSION_COUNTS,
)

# Model families eligible for selection, simplest first: a later one needs a strictly higher F1.
LOCKABLE_FAMILIES = ("logistic", "boosting")


def sweep_thresholds(
    scored: DataFrame,
    thresholds: Sequence[float],
    by: Sequence[str] = (),
    dedup_key: str | None = None,
) -> DataFrame:
    """Compute confusion counts and rates per group and ``threshold`` in a single pass.

    Rows are bucketed by how many thresholds their score meets, which determines their prediction
    at every threshold. Only the small set of bucket counts is then replicated per threshold.
    """
    validate_thresholds(thresholds)
    grid = [float(threshold) for threshold in thresholds]
    sorted_thresholds = sorted(set(grid))
    boundaries = [(threshold,) for threshold in sorted_thresholds]
    bucketed = with_range_index(
        scored, "reached", [F.col(SCORE).cast("double")], boundaries
    )
    is_flagged = F.col("reached") >= F.array_position(
        F.lit(sorted_thresholds), F.col("threshold")
    )
    return (
        class_counts(bucketed, [*by, "reached"], dedup_key)
        .select("*", F.posexplode(F.lit(grid)).alias("grid_no", "threshold"))
        .groupBy(*by, "grid_no", "threshold")
        .agg(*confusion_counts(is_flagged))
        .withColumns(confusion_rates())
        .drop("grid_no")
    )


def sweep_distinct_scores(
    scored: DataFrame, by: Sequence[str] = (), dedup_key: str | None = None
) -> DataFrame:
    """Compute the :func:`sweep_thresholds` metrics at each group's distinct scores.

    ``thresholds_tried`` is the number of distinct scores in the group.
    """
    levels = score_levels(scored, by, dedup_key).to_frame()
    counts = levels.select(
        *by,
        F.col(SCORE).alias("threshold"),
        F.expr("total_levels AS thresholds_tried"),
        F.expr("running_positives AS true_positive"),
        F.expr("running_negatives AS false_positive"),
        F.expr("total_negatives - running_negatives AS true_negative"),
        F.expr("total_positives - running_positives AS false_negative"),
    )
    return counts.withColumns(confusion_rates())


def best_threshold(sweep_results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's highest-F1 row, breaking ties by highest precision, recall, threshold."""
    return best_per_group(sweep_results, by, ["f1", "precision", "recall", "threshold"])


def min_cost_threshold(
    sweep_results: DataFrame,
    false_negative_cost: float,
    capacity: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each group's sweep row with the lowest misclassification ``cost``.

    A false positive costs 1 and a false negative costs ``false_negative_cost``. ``capacity`` is the
    maximum fraction of rows that may be flagged. Ties go to the threshold that flags fewer rows. If
    no threshold improves on ``cost_of_no_action``, the threshold is null and nothing is flagged.
    """
    validate_fractions([capacity])
    weight = F.lit(float(false_negative_cost))
    reduces_cost = weight * F.col("true_positive") > F.col("false_positive")
    is_eligible = reduces_cost & (
        F.col("predicted_positive_count") <= capacity * F.col("row_count")
    )
    true_positives, false_positives = (
        F.when(is_eligible, F.col(name)).otherwise(0)
        for name in ("true_positive", "false_positive")
    )
    candidates = sweep_results.select(
        *by,
        F.when(is_eligible, F.col("threshold")).alias("threshold"),
        true_positives.alias("true_positive"),
        false_positives.alias("false_positive"),
        (F.expr("row_count - positive_cases") - false_positives).alias("true_negative"),
        (F.col("positive_cases") - true_positives).alias("false_negative"),
    ).withColumn("cost", weight * F.col("false_negative") + F.col("false_positive"))
    best = best_per_group(candidates, by, [-F.col("cost"), "threshold"]).withColumns(
        confusion_rates()
    )
    return best.withColumn("cost_of_no_action", weight * F.col("positive_cases"))


def best_model(
    candidates: DataFrame, family_column: str, id_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's eligible candidate with the highest ``f1``, and the ``candidate_count``.

    Only ``LOCKABLE_FAMILIES`` are eligible. Ties go to the simpler family, then to the lowest id.
    """
    complexity = F.array_position(F.lit(list(LOCKABLE_FAMILIES)), F.col(family_column))
    value_columns = [name for name in candidates.columns if name not in by]
    best = F.min_by(
        F.struct(*value_columns), F.struct(-F.col("f1"), complexity, id_column)
    )
    return (
        candidates.where(complexity > 0)
        .groupBy(*by)
        .agg(best.alias("winner"), F.count("*").alias("candidate_count"))
        .where("candidate_count > 0")
        .select(*by, "winner.*", "candidate_count")
    )
