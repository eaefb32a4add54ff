"""Exact classification metrics for a scored DataFrame."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscope.functions.outcomes import (
    CONFUSION_COUNTS,
    Threshold,
    confusion_counts,
    confusion_rates,
    has_both_classes,
    is_flagged,
    squared_error,
    threshold_column,
)
from riskscope.functions.uncertainty import Z_95
from riskscope.operators.copies import class_counts, partial_class_counts
from riskscope.operators.ordering import OrderedGroups
from riskscope.schema import LABEL, SCORE

# The columns of a full metric record.
METRIC_COLUMNS = (
    "row_count",
    "target_prevalence",
    "threshold",
    "predicted_positive_count",
    "predicted_positive_rate",
    "roc_auc",
    "pr_auc",
    "brier_score",
    "precision",
    "recall",
    "f1",
    *CONFUSION_COUNTS,
)

# Aggregates over score levels. Multiply counts as doubles, since pair counts can overflow a long.
_RANKING_METRIC_SQL = {
    "roc_auc": """try_divide(
        sum(negatives * (running_positives - positives / 2D)),
        double(sum(positives)) * sum(negatives))""",
    "average_precision": """coalesce(try_divide(
        sum(positives * (running_positives / (running_positives + running_negatives))),
        sum(positives)), 0D)""",
    "brier_score": f"""
        sum(positives * (1 - {SCORE}) * (1 - {SCORE}) + negatives * {SCORE} * {SCORE})
        / sum(positives + negatives)""",
    "average_predicted_probability": f"""sum((positives + negatives) * {SCORE})
        / sum(positives + negatives)""",
    "max_probability": f"max({SCORE})",
    "row_count": "coalesce(sum(positives + negatives), 0)",
    "positive_cases": "coalesce(sum(positives), 0)",
}


def score_levels(
    scored: DataFrame,
    by: Sequence[str] = (),
    once_per: str | None = None,
    sample_from: DataFrame | None = None,
) -> OrderedGroups:
    """Aggregate to one row per distinct score, descending, for all ranking metrics and curves.

    Each level has its own ``positives`` and ``negatives``. ``running_positives`` and
    ``running_negatives`` count the rows predicted positive with that score as the threshold, and
    ``running_levels`` is its rank. Ties are aggregated before the shuffle, so a constant score
    is cheap.
    """
    counts = class_counts(scored, [*by, SCORE], once_per)
    return ordered_levels(counts, by, scored if sample_from is None else sample_from)


def ordered_levels(
    counts: DataFrame, by: Sequence[str], sample_from: DataFrame | None = None
) -> OrderedGroups:
    """Build :func:`score_levels` from ``positives`` and ``negatives`` per group and score."""
    measures = {
        "positives": F.col("positives"),
        "negatives": F.col("negatives"),
        "levels": F.lit(1),
    }
    return OrderedGroups.of(
        counts, by, [-F.col(SCORE)], sample_from
    ).with_running_totals(measures)


def summarise_levels(
    levels: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate score levels into the :func:`ranking_metrics` columns plus any ``extra_aggs``."""
    ranking_aggs = [
        F.expr(f"{formula} AS {name}") for name, formula in _RANKING_METRIC_SQL.items()
    ]
    summary = levels.groupBy(*by).agg(*ranking_aggs, *extra_aggs)
    return summary.withColumn(
        "pr_auc", F.when(has_both_classes(), F.col("average_precision"))
    )


def ranking_metrics(
    scored: DataFrame,
    by: Sequence[str] = (),
    once_per: str | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Compute threshold-independent metrics, one row per group.

    ``roc_auc`` is the probability that a positive scores above a negative, with ties counting half.
    ``average_precision`` is the mean, over positives, of the precision at their own score: a step
    sum, not the trapezoidal rule, and 0 without positives. ``pr_auc`` is the same value, but like
    ``roc_auc`` it is null unless both classes occur. The result also includes ``brier_score``,
    ``average_predicted_probability``, ``max_probability``, ``row_count`` and ``positive_cases``.
    """
    return summarise_levels(
        score_levels(scored, by, once_per, sample_from).to_frame(), by
    )


def roc_auc_interval(
    scored: DataFrame, by: Sequence[str] = (), once_per: str | None = None
) -> DataFrame:
    """Compute :func:`ranking_metrics` with ROC-AUC ``standard_error`` and 95% confidence bounds.

    The standard error follows DeLong, DeLong and Clarke-Pearson (1988), using the variance of each
    class's placement values (the fraction of the other class that a row outscores). Rows are
    assumed independent, and groups with fewer than two rows of either class are dropped.
    """

    def build_variance_sql(own_class: str, other_class: str) -> str:
        placement = f"try_divide(running_{other_class} - {other_class} / 2D, total_{other_class})"
        mean, mean_square = (
            f"try_divide(sum({own_class} * pow({placement}, {p})), sum({own_class}))"
            for p in (1, 2)
        )
        # Force zero variance for constant placements; floating-point error would leave a residual.
        present = f"if({own_class} > 0, {placement}, NULL)"
        variance = f"if(min({present}) = max({present}), 0D, abs({mean_square} - pow({mean}, 2)))"
        return f"try_divide({variance}, sum({own_class}) - 1)"

    variances = build_variance_sql("positives", "negatives"), build_variance_sql(
        "negatives", "positives"
    )
    standard_error = F.expr(f"sqrt({' + '.join(variances)}) AS standard_error")
    bounds = {
        "lower_bound": F.expr(f"greatest(roc_auc - {Z_95} * standard_error, 0D)"),
        "upper_bound": F.expr(f"least(roc_auc + {Z_95} * standard_error, 1D)"),
    }
    summary = summarise_levels(
        score_levels(scored, by, once_per).to_frame(), by, standard_error
    )
    return summary.where("positive_cases BETWEEN 2 AND row_count - 2").withColumns(
        bounds
    )


def threshold_metrics(
    scored: DataFrame,
    threshold: Threshold,
    by: Sequence[str] = (),
    once_per: str | None = None,
) -> DataFrame:
    """Compute the confusion matrix counts and derived rates, without sorting."""
    classified = scored.withColumn("_flagged", is_flagged(threshold))
    partial_counts = partial_class_counts(classified, [*by, "_flagged"], once_per)
    counts = partial_counts.groupBy(*by).agg(*confusion_counts(F.col("_flagged")))
    return counts.withColumns(confusion_rates())


def evaluate(
    scored: DataFrame,
    threshold: Threshold,
    by: Sequence[str] = (),
    once_per: str | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Compute :func:`ranking_metrics` and :func:`threshold_metrics`, with a ``threshold`` column.

    For per-group thresholds, pass a column and include it in ``by`` as well.
    """
    levels = score_levels(scored, by, once_per, sample_from).to_frame()
    return evaluate_levels(levels, threshold, by)


def evaluate_levels(
    levels: DataFrame, threshold: Threshold, by: Sequence[str]
) -> DataFrame:
    """Compute the :func:`evaluate` metrics from precomputed score levels."""
    summary = summarise_levels(levels, by, *confusion_counts(is_flagged(threshold)))
    return summary.withColumns(
        {**confusion_rates(), "threshold": threshold_column(threshold)}
    )


def score_summary(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row count, prevalence, Brier score, and mean score overall and per actual class."""
    score, label = F.col(SCORE), F.col(LABEL)
    return scored.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.avg(label).alias("target_prevalence"),
        F.avg(squared_error()).alias("brier_score"),
        F.avg(score).alias("average_predicted_probability"),
        F.avg(F.when(label == 1, score)).alias("mean_positive_score"),
        F.avg(F.when(label == 0, score)).alias("mean_negative_score"),
    )


def confusion_cells(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the four confusion counts to rows of ``actual``, ``predicted``, ``record_count``."""
    stack_sql = """stack(4, 0L, 0L, true_negative, 0L, 1L, false_positive,
                        1L, 0L, false_negative, 1L, 1L, true_positive)"""
    return counts.select(
        *by, F.expr(stack_sql).alias("actual", "predicted", "record_count")
    )
