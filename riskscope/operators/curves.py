"""Exact ROC and precision-recall curves, with one point per distinct score."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscope.operators.copies import class_counts
from riskscope.operators.metrics import ordered_levels, score_levels
from riskscope.schema import SCORE
from riskscope.sources.storage import checkpoint


def roc_curve(
    scored: DataFrame,
    by: Sequence[str] = (),
    drop_redundant: bool = True,
    once_per: str | None = None,
) -> DataFrame:
    """Compute the ROC curve for each group with both classes. ``point_no`` 0 is the origin.

    An interior point is redundant if the steps before and after it are equal, which makes it
    collinear with its neighbours.
    """
    levels = ordered_levels(
        checkpoint(class_counts(scored, [*by, SCORE], once_per)), by
    )
    index_column = "running_levels"
    if drop_redundant:
        keep_condition = (
            "running_levels = 1 OR NOT next_step <=> struct(positives, negatives)"
        )
        levels = levels.with_next("next_step", "positives", "negatives").where(
            F.expr(keep_condition)
        )
        levels = levels.with_positions()
        index_column = "position"
    rates = {
        "false_positive_rate": ("running_negatives / total_negatives", 0.0),
        "true_positive_rate": ("running_positives / total_positives", 0.0),
    }
    valid_levels = levels.to_frame().where(
        "total_positives > 0 AND total_negatives > 0"
    )
    return _curve_points(valid_levels, by, index_column, rates)


def pr_curve(
    scored: DataFrame, by: Sequence[str] = (), once_per: str | None = None
) -> DataFrame:
    """Compute the precision-recall curve for each group with at least one positive.

    ``point_no`` 0 has no predicted positives, and its precision is 1 by convention.
    """
    rates = {
        "precision": (
            "running_positives / (running_positives + running_negatives)",
            1.0,
        ),
        "recall": ("running_positives / total_positives", 0.0),
    }
    valid_levels = (
        score_levels(scored, by, once_per).to_frame().where("total_positives > 0")
    )
    return _curve_points(valid_levels, by, "running_levels", rates)


def _curve_points(
    levels: DataFrame,
    by: Sequence[str],
    index_column: str,
    rates: Mapping[str, tuple[str, float]],
) -> DataFrame:
    """Return one point per score level. ``rates`` maps each axis to its SQL and value at point 0.

    The first level also emits point 0, which avoids a second pass.
    """
    point_no_sql = (
        f"explode(sequence(if({index_column} = 1, 0L, {index_column}), {index_column}))"
    )
    has_threshold = F.col("point_no") > 0
    return levels.withColumn("point_no", F.expr(point_no_sql)).select(
        *by,
        "point_no",
        F.when(has_threshold, F.col(SCORE)).alias("threshold"),
        *(
            F.when(has_threshold, F.expr(expression))
            .otherwise(initial_value)
            .alias(name)
            for name, (expression, initial_value) in rates.items()
        ),
    )
