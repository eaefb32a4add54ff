"""Model performance by subgroup. Differences are diagnostic and do not determine fairness."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskscope.functions.outcomes import CONFUSION_COUNTS, Threshold
from riskscope.functions.uncertainty import gap_z_score, wilson_bounds
from riskscope.operators import calibration, metrics
from riskscope.operators.copies import class_counts
from riskscope.operators.joins import broadcast_if_small
from riskscope.operators.ordering import OrderedGroups
from riskscope.operators.picking import top_n_lists
from riskscope.operators.ranges import RangeBoundaries
from riskscope.schema import LABEL, SCORE
from riskscope.session import task_count
from riskscope.settings import validate_count
from riskscope.sources.storage import checkpoint

SUBGROUP_KEYS = ("group_column", "group_value")
SUBGROUP_PAIR_KEYS = ("first_column", "first_value", "second_column", "second_value")

# All metric columns reported for a subgroup.
SUBGROUP_METRIC_COLUMNS = (
    "record_count",
    "positive_cases",
    "positive_prevalence",
    "average_predicted_probability",
    "predicted_positive_count",
    "predicted_positive_rate",
    "roc_auc",
    "pr_auc",
    "brier_score",
    "precision",
    "recall",
    "false_positive_rate",
    "false_negative_rate",
    *CONFUSION_COUNTS,
)

# Target number of subgroup score levels aggregated and sorted per task.
LEVELS_PER_TASK = 500_000

# Each score range holds about this many tasks' worth of levels, which limits skew from any one group.
_TASKS_PER_RANGE = 4

# Constant grouping column used to compute overall metrics alongside the subgroup metrics.
_OVERALL_GROUP = "_everyone"

# Unpivots three rates: the fraction predicted positive among all cases, positives and negatives.
_STACKED_RATES_SQL = """stack(3,
    'predicted_positive_rate', predicted_positive_count, row_count,
    'recall', true_positive, positive_cases,
    'false_positive_rate', false_positive, row_count - positive_cases
) AS (metric, flagged_count, case_count)"""


def subgroup_metrics(
    scored: DataFrame,
    group_columns: Sequence[str],
    threshold: Threshold,
    minimum_size: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``SUBGROUP_METRIC_COLUMNS`` for each subgroup with at least ``minimum_size`` rows.

    Each column is grouped independently, and null values form their own subgroup.
    """
    levels = _subgroup_levels(scored, group_columns, by)
    metrics_df = metrics.evaluate_levels(levels, threshold, [*by, *SUBGROUP_KEYS])
    return _filter_by_minimum_size(metrics_df, minimum_size).select(
        *by, *SUBGROUP_KEYS, *SUBGROUP_METRIC_COLUMNS
    )


def subgroup_rates(
    scored: DataFrame,
    group_columns: Sequence[str],
    threshold: Threshold,
    minimum_size: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute only the counts and rates of :func:`subgroup_metrics`, which avoids a sort."""
    rates = metrics.threshold_metrics(
        _unpivot_group_columns(scored, group_columns), threshold, [*by, *SUBGROUP_KEYS]
    )
    return _filter_by_minimum_size(rates, minimum_size)


def intersection_rates(
    scored: DataFrame,
    group_columns: Sequence[str],
    threshold: Threshold,
    minimum_size: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute counts and rates for pairwise subgroup intersections that meet ``minimum_size``."""
    pairs = [
        F.struct(
            *_subgroup_key_columns(first, "first"),
            *_subgroup_key_columns(second, "second"),
        )
        for first, second in combinations(group_columns, 2)
    ]
    exploded = scored.select("*", F.inline(F.array(*pairs)))
    rates = metrics.threshold_metrics(exploded, threshold, [*by, *SUBGROUP_PAIR_KEYS])
    return _filter_by_minimum_size(rates, minimum_size)


def subgroup_calibration(
    scored: DataFrame,
    id_column: str,
    group_columns: Sequence[str],
    minimum_size: int,
    by: Sequence[str] = (),
    bins: int = 10,
) -> DataFrame:
    """Compute ``calibration_error`` for each subgroup with at least ``minimum_size`` rows.

    Each subgroup is binned separately. ``overall_calibration_error`` is included for comparison,
    with all rows of the ``by`` group binned together.
    """
    keys = [*by, *SUBGROUP_KEYS]
    cases = checkpoint(scored.select(*by, *group_columns, id_column, LABEL, SCORE))
    unpivoted = _unpivot_group_columns(
        cases.withColumn(_OVERALL_GROUP, F.lit("")), [*group_columns, _OVERALL_GROUP]
    )
    bin_stats = calibration.calibration_bins(
        unpivoted, id_column, keys, bins, sample_from=cases
    )
    summary = checkpoint(
        _filter_by_minimum_size(
            calibration.summarise_calibration(bin_stats, keys), minimum_size
        ).select(
            F.struct(F.lit(0), *by).alias("_group"),
            *keys,
            "record_count",
            F.col("positive_prevalence").alias("observed_positive_rate"),
            "average_predicted_probability",
            F.col("weighted_absolute_calibration_error").alias("calibration_error"),
        )
    )
    is_overall = F.col("group_column") == _OVERALL_GROUP
    overall = summary.where(is_overall).selectExpr(
        "_group", "calibration_error AS overall_calibration_error"
    )
    return summary.where(~is_overall).join(overall, "_group").drop("_group")


def subgroup_disparity(
    scored: DataFrame,
    group_columns: Sequence[str],
    threshold: Threshold,
    minimum_size: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare each subgroup's predicted positive rate, recall and false positive rate to the rest.

    Returns one row per subgroup that meets ``minimum_size`` and ``metric`` with a non-zero
    denominator. Each row has the ``rate``, its 95% confidence interval, the ``rest_rate`` of cases
    outside the subgroup, and the ``z_score`` of the difference. Rows are assumed independent. About
    5% of z-scores exceed 2 in magnitude by chance, so use a stricter cutoff for multiple comparisons.
    """
    unpivoted = _unpivot_group_columns(
        scored.withColumn(_OVERALL_GROUP, F.lit("")), [*group_columns, _OVERALL_GROUP]
    )
    counts = metrics.threshold_metrics(unpivoted, threshold, [*by, *SUBGROUP_KEYS])
    metric_counts = counts.select(
        *by, *SUBGROUP_KEYS, "row_count", F.expr(_STACKED_RATES_SQL)
    )
    eligible_counts = checkpoint(
        _filter_by_minimum_size(metric_counts, minimum_size).where("case_count > 0")
    )

    # Use a struct key so that the join is null-safe for group values.
    keyed = eligible_counts.withColumn("_measure", F.struct(*by, "metric"))
    is_overall = F.col("group_column") == _OVERALL_GROUP
    overall = keyed.where(is_overall).selectExpr(
        "_measure", "flagged_count AS all_flagged", "case_count AS all_cases"
    )
    joined = keyed.where(~is_overall).join(broadcast_if_small(overall), "_measure")

    flagged = F.col("flagged_count")
    cases = F.col("case_count")
    all_flagged = F.col("all_flagged")
    all_cases = F.col("all_cases")
    lower, upper = wilson_bounds(flagged, cases)
    return joined.select(
        *by,
        *SUBGROUP_KEYS,
        "metric",
        cases,
        (flagged / cases).alias("rate"),
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
        F.try_divide(all_flagged - flagged, all_cases - cases).alias("rest_rate"),
        gap_z_score(flagged, cases, all_flagged, all_cases).alias("z_score"),
    )


def best_and_worst_subgroups(
    subgroups: DataFrame, by: Sequence[str] = (), length: int = 3
) -> DataFrame:
    """Return the subgroups with the highest and lowest recall and highest false positive rate."""
    include_all, recall = F.lit(True), F.col("recall")
    rankings = {
        "highest_recall": (include_all, -recall),
        "lowest_recall": (include_all, recall),
        "highest_false_positive_rate": (include_all, -F.col("false_positive_rate")),
    }
    return top_n_lists(subgroups, by, rankings, SUBGROUP_KEYS, length)


def rank_subgroups(subgroups: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a ``group_label`` and ascending ranks by recall and by false positive rate."""

    def build_sort_keys(rate_column: str) -> list[Column]:
        """Sort ascending, nulls last. Nulls are coalesced so any key can be a range boundary."""
        rate_keys = [F.isnull(rate_column), F.coalesce(rate_column, F.lit(0.0))]
        value_keys = [F.isnull("group_value"), F.coalesce("group_value", F.lit(""))]
        return [*rate_keys, F.col("group_column"), *value_keys]

    rates = checkpoint(
        subgroups.select(*by, *SUBGROUP_KEYS, "recall", "false_positive_rate")
    )
    label_sql = (
        "concat(group_column, ': ', coalesce(group_value, '(missing)')) AS group_label"
    )
    return (
        OrderedGroups.of(rates, by, build_sort_keys("recall"))
        .with_positions("recall_rank", "ranked_groups")
        .reordered(build_sort_keys("false_positive_rate"), rates)
        .with_positions("false_positive_rank")
        .to_frame()
        .select(
            *by,
            *SUBGROUP_KEYS,
            F.expr(label_sql),
            "recall",
            "false_positive_rate",
            "recall_rank",
            "false_positive_rank",
        )
    )


def _subgroup_levels(
    scored: DataFrame, group_columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the score levels of every subgroup, unpivoting only after the last large shuffle.

    Rows with the same group values and score are pre-aggregated, then repartitioned by group and
    score range. Each range also gets one offset row per subgroup, holding the subgroup's
    cumulative counts from all higher score ranges.
    """
    count_columns = ("positives", "negatives")
    columns = list(group_columns)
    cast_df = scored.withColumns({name: F.col(name).cast("string") for name in columns})
    counts = checkpoint(class_counts(cast_df, [*by, *columns, SCORE]))
    # Set the partition count explicitly, as AQE would size partitions before the unpivot adds rows.
    num_partitions = task_count(
        scored.sparkSession, counts.count() * len(columns), LEVELS_PER_TASK
    )
    counts = RangeBoundaries.of(
        counts, [-F.col(SCORE)], num_partitions // _TASKS_PER_RANGE
    ).place(counts, "_range")
    cell_keys = ["_range", *by, *SUBGROUP_KEYS]
    sums = [F.sum(name).alias(name) for name in count_columns]

    # This window only processes one row per range in each subgroup.
    running_window = Window.partitionBy(*by, *SUBGROUP_KEYS).orderBy("_range")
    cells = _unpivot_group_columns(counts, columns).groupBy(*cell_keys).agg(*sums)
    offsets = cells.select(
        *("_range", *by),
        F.col("group_column").alias("_opens"),
        *(F.col("group_value").alias(name) for name in columns),
        *(
            (F.sum(name).over(running_window) - F.col(name)).alias(name)
            for name in count_columns
        ),
    )

    repartitioned = counts.unionByName(offsets, allowMissingColumns=True).repartition(
        num_partitions, "_range", *by
    )
    unpivoted = _unpivot_group_columns(repartitioned, columns).where(
        "_opens IS NULL OR _opens = group_column"
    )
    cell_window = Window.partitionBy(*cell_keys).orderBy(F.desc_nulls_first(SCORE))
    cell_window = cell_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_totals = {
        f"running_{name}": F.sum(name).over(cell_window) for name in count_columns
    }
    return (
        unpivoted.groupBy(*cell_keys, SCORE)
        .agg(*sums)
        .withColumns(running_totals)
        .where(F.isnotnull(SCORE))
    )


def _subgroup_key_columns(column: str, prefix: str) -> tuple[Column, Column]:
    value = F.col(column).cast("string")
    return F.lit(column).alias(f"{prefix}_column"), value.alias(f"{prefix}_value")


def _unpivot_group_columns(
    scored: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Emit each row once per grouping column, so that a single aggregation covers all of them."""
    key_structs = [
        F.struct(*_subgroup_key_columns(column, "group")) for column in group_columns
    ]
    return scored.select("*", F.inline(F.array(*key_structs)))


def _filter_by_minimum_size(summary: DataFrame, minimum_size: int) -> DataFrame:
    validate_count("minimum_size", minimum_size)
    renames = {"row_count": "record_count", "target_prevalence": "positive_prevalence"}
    return summary.where(F.col("row_count") >= minimum_size).withColumnsRenamed(renames)
