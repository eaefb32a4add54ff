"""Exact and approximate percentiles per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscope.errors import SettingsError
from riskscope.operators.metrics import score_levels
from riskscope.operators.ordering import OrderedGroups
from riskscope.schema import SCORE

# Percentiles reported for a score distribution.
SCORE_PERCENTILES = (0, 25, 50, 75, 90, 95, 99, 100)

# The relative rank error of an approximate percentile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000


def percentiles(
    df: DataFrame,
    column: str,
    percents: Sequence[int] = SCORE_PERCENTILES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles (``percentile``, ``row_count``, ``value``).

    Spark's built-in ``percentile`` keeps every distinct value of a group in one task's memory. This
    function instead looks up the requested ranks in a distributed running total of value counts.
    """
    counts = df.groupBy(*by, column).agg(F.count("*").alias("rows"))
    return percentiles_from_counts(counts, column, percents, by, sample_from=df)


def percentiles_from_counts(
    counts: DataFrame,
    column: str,
    percents: Sequence[int],
    by: Sequence[str] = (),
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Compute :func:`percentiles` from one row per group and value, with its count in ``rows``."""
    _validate_percentiles(percents)
    value = F.col(column)
    ordered = OrderedGroups.of(
        counts.where(value.isNotNull()), by, [value], sample_from
    )
    running_totals = ordered.with_running_totals({"rows": F.col("rows")}).to_frame()
    values = F.array(*(_percentile(column, percentile) for percentile in percents))
    summary = running_totals.groupBy(*by).agg(
        F.sum("rows").alias("row_count"), values.alias("value")
    )
    return _explode_percentiles(summary.where("row_count > 0"), percents, "value")


def score_distribution(
    scored: DataFrame, by: Sequence[str] = (), dedup_key: str | None = None
) -> DataFrame:
    """Return exact percentiles ``p0`` to ``p100`` and each class's mean score, one row per group."""
    total_rows_sql = "total_positives + total_negatives"
    ascending_counts = {
        "rows": F.expr("positives + negatives"),
        "total_rows": F.expr(total_rows_sql),
        "running_rows": F.expr(
            f"{total_rows_sql} - (running_positives - positives) - (running_negatives - negatives)"
        ),
    }
    levels = (
        score_levels(scored, by, dedup_key).to_frame().withColumns(ascending_counts)
    )
    return levels.groupBy(*by).agg(
        F.expr("coalesce(sum(rows), 0) AS row_count"),
        *(
            _percentile(SCORE, percentile).alias(f"p{percentile}")
            for percentile in SCORE_PERCENTILES
        ),
        F.expr(
            f"try_divide(sum(positives * {SCORE}), sum(positives)) AS mean_positive_score"
        ),
        F.expr(
            f"try_divide(sum(negatives * {SCORE}), sum(negatives)) AS mean_negative_score"
        ),
    )


def approximate_percentiles(
    df: DataFrame,
    column: str,
    percents: Sequence[int] = SCORE_PERCENTILES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Estimate percentiles with mergeable sketches (``percentile``, ``row_count``, ``estimate``).

    Each estimate is a value from the input, and percentiles 0 and 100 are exact.
    """
    _validate_percentiles(percents)
    fractions = [percentile / 100 for percentile in percents]
    sketch = F.percentile_approx(column, fractions, SKETCH_ACCURACY)
    exact = {0: F.min(column), 100: F.max(column)}
    estimates = F.array(
        *(exact.get(percentile, sketch[i]) for i, percentile in enumerate(percents))
    )
    summary = df.groupBy(*by).agg(
        F.count(column).alias("row_count"), estimates.alias("estimate")
    )
    return _explode_percentiles(summary, percents, "estimate")


def _percentile(column: str, percentile: int) -> Column:
    """Build an aggregate expression for a linearly interpolated percentile.

    Expects one row per distinct value, with ``rows``, ``running_rows`` and ``total_rows``.
    """
    rank = f"((total_rows - 1) * {percentile} / 100D)"
    lower = f"min(if(running_rows > floor({rank}), {column}, NULL))"
    upper = f"min(if(running_rows > ceil({rank}), {column}, NULL))"
    weight = f"max({rank} % 1)"
    return F.expr(
        f"if({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
    )


def _explode_percentiles(
    summary: DataFrame, percents: Sequence[int], value_column: str
) -> DataFrame:
    by = [name for name in summary.columns if name not in ("row_count", value_column)]
    arrays_df = summary.withColumn(
        "percentile", F.lit(list(percents)).cast("array<bigint>")
    )
    exploded = arrays_df.select(
        *by, "row_count", F.inline(F.arrays_zip("percentile", value_column))
    )
    return exploded.select(*by, "percentile", "row_count", value_column)


def _validate_percentiles(percents: Sequence[int]) -> None:
    if not percents or not all(percentile in range(101) for percentile in percents):
        raise SettingsError(
            f"percentiles must be whole numbers from 0 to 100, got {list(percents)}"
        )
