"""Feature and score drift relative to a model's training or baseline period."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskscope.functions.values import observed
from riskscope.operators.copies import distinct_counts
from riskscope.operators.features import FeatureSet
from riskscope.operators.ordering import with_value_bins
from riskscope.schema import SCORE, SNAPSHOT_DATE
from riskscope.settings import Period, validate_count
from riskscope.sources.storage import checkpoint


def feature_drift(
    df: DataFrame,
    features: FeatureSet,
    train: Period,
    later_periods: Sequence[Period],
    bins: int = 10,
) -> DataFrame:
    """Compute the population ``stability_index`` (PSI) per feature and non-empty later period.

    Numeric features are binned by training quantiles. Frequent numeric values, categories and
    missing values each get their own bin. Every bin used in either period gets a pseudocount of 0.5
    in both, which keeps the index finite. By convention, below 0.1 means no drift and above 0.25
    means substantial drift.
    """
    validate_count("bins", bins, minimum=2)
    periods = [train, *later_periods]
    count_dfs = []
    if features.numbers:
        numeric_columns = [observed(name).alias(name) for name in features.numbers]
        count_dfs.append(
            _bin_value_counts(
                _value_counts(df, numeric_columns, periods), train.name, bins
            )
        )
    if features.text:
        count_dfs.append(_value_counts(df, features.text, periods))
    bin_counts = (
        reduce(DataFrame.unionByName, count_dfs)
        .withColumnRenamed(train.name, "fitted")
        .unpivot(["feature", "value", "fitted"], None, "split", "rows")
    )
    return _summarise_drift(bin_counts.where("fitted + rows > 0"))


def score_drift(
    score_log: DataFrame,
    id_column: str,
    baseline: Period,
    by: Sequence[str] = (),
    bins: int = 10,
) -> DataFrame:
    """Compute the ``stability_index`` of each group's scores for each month after the baseline.

    It needs no labels, so it can alert a full prediction horizon before any performance metric.
    Scores are binned like the numeric features in :func:`feature_drift`, and rows are deduplicated
    by id. Groups without baseline scores are omitted.
    """
    is_after_baseline = F.to_date(SNAPSHOT_DATE) > baseline.end
    month = F.when(is_after_baseline, F.trunc(SNAPSHOT_DATE, "month"))
    scores = score_log.where(baseline.holds() | is_after_baseline).withColumn(
        "month_start", month
    )
    levels = (
        distinct_counts(scores, [*by, "month_start", SCORE], id_column)
        .groupBy(*by, "month_start", SCORE)
        .agg(F.sum("rows").alias("rows"))
        .groupBy(*by, SCORE)
        .agg(
            F.expr("sum(if(month_start IS NULL, rows, 0)) AS fitted"),
            F.expr("collect_list(struct(month_start, rows)) AS by_month"),
        )
    )
    bin_counts = [
        F.expr(f"sum(if(value_bin = {index}, rows, 0))") for index in range(2 * bins)
    ]
    monthly_histograms = (
        with_value_bins(checkpoint(levels), by, [F.col(SCORE)], "fitted", bins)
        .select(*by, SCORE, "value_bin", F.inline("by_month"))
        .groupBy(*by, "month_start")
        .agg(
            F.array(*bin_counts).alias("counts"),
            F.expr(f"sum(rows * {SCORE}) / sum(rows) AS mean"),
        )
    )

    # These window partitions are small: one row per month.
    baseline_stats = F.max(F.when(F.isnull("month_start"), F.struct("counts", "mean")))
    return (
        monthly_histograms.withColumn(
            "baseline", baseline_stats.over(Window.partitionBy(*by))
        )
        .where("month_start IS NOT NULL AND baseline IS NOT NULL")
        .selectExpr(
            "*", "inline(arrays_zip(baseline.counts, counts)) AS (fitted, rows)"
        )
        .where("fitted + rows > 0")
        .groupBy(*by, "month_start")
        .agg(
            F.sum("fitted").alias("baseline_rows"),
            F.sum("rows").alias("row_count"),
            _stability_index().alias("stability_index"),
            F.first("baseline.mean").alias("baseline_mean_score"),
            F.first("mean").alias("mean_score"),
        )
    )


def _value_counts(
    df: DataFrame, columns: Sequence[Column | str], periods: Sequence[Period]
) -> DataFrame:
    """Return one row per ``feature`` and ``value``, with a row count column for each period."""
    period_names = [period.name for period in periods]
    flagged = df.select(
        *(period.holds().alias(period.name) for period in periods), *columns
    )
    unpivoted = flagged.unpivot(period_names, None, "feature", "value")
    return unpivoted.groupBy("feature", "value").agg(
        *(F.count_if(n).alias(n) for n in period_names)
    )


def _bin_value_counts(counts: DataFrame, train_column: str, bins: int) -> DataFrame:
    """Aggregate numeric value counts into bins with roughly equal numbers of training rows."""
    counts = checkpoint(counts)
    non_null = counts.where("value IS NOT NULL")
    binned = with_value_bins(
        non_null, ["feature"], [F.col("value")], train_column, bins
    )
    period_names = [name for name in counts.columns if name not in ("feature", "value")]
    return (
        binned.select("feature", F.col("value_bin").alias("value"), *period_names)
        .unionByName(counts.where("value IS NULL"))
        .groupBy("feature", F.col("value").cast("string").alias("value"))
        .agg(*(F.sum(period).alias(period) for period in period_names))
    )


def _stability_index() -> Column:
    """Return the PSI aggregate over baseline (``fitted``) and later (``rows``) bin counts.

    Each period's proportions sum to 1, so the totals cancel out of the logarithm.
    """
    expected = F.col("fitted") + 0.5
    actual = F.col("rows") + 0.5
    log_ratio = F.ln(actual / expected)
    return F.sum(actual * log_ratio) / F.sum(actual) - F.sum(
        expected * log_ratio
    ) / F.sum(expected)


def _summarise_drift(bin_counts: DataFrame) -> DataFrame:
    def missing_rate(count_column: str) -> Column:
        return F.expr(
            f"try_divide(sum(if(value IS NULL, {count_column}, 0)), sum({count_column}))"
        )

    return (
        bin_counts.groupBy("split", "feature")
        .agg(
            F.sum("fitted").alias("train_rows"),
            F.sum("rows").alias("row_count"),
            _stability_index().alias("stability_index"),
            missing_rate("fitted").alias("train_missing_rate"),
            missing_rate("rows").alias("missing_rate"),
        )
        .where("train_rows > 0 AND row_count > 0")
    )
