"""Lift and capture rate by risk band and among the highest-scoring rows.

Capture rate is the share of a group's positives that fall in a segment, and lift is capture rate
divided by the segment's share of the group's rows. Both are 0 in a group without positives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskscope.functions.values import divide_or_zero
from riskscope.operators.bands import (
    band_totals,
    equal_count_band_rule,
    descending_risk_order,
)
from riskscope.settings import validate_fractions


def risk_bands(
    scored: DataFrame,
    id_column: str,
    by: Sequence[str] = (),
    bands: int = 10,
    has_copies: bool = False,
) -> DataFrame:
    """Compute per-band and cumulative capture and lift for equal-count bands (1 is riskiest)."""
    order = descending_risk_order(id_column)
    totals = band_totals(
        scored,
        id_column,
        by,
        order,
        equal_count_band_rule(bands),
        has_copies,
        bands=bands,
    )
    population_share = F.expr("rows / group_size")
    cumulative_population_share = F.expr("last_position / group_size")
    capture_rate = divide_or_zero("positives", "all_positives")
    cumulative_capture_rate = divide_or_zero("positives_so_far", "all_positives")
    return _with_cumulative_totals(totals, by).select(
        *by,
        F.expr("segment AS risk_band"),
        F.expr("rows AS record_count"),
        F.expr("positives AS positive_cases"),
        F.expr("scores / rows AS average_predicted_probability"),
        F.expr("positives / rows AS observed_positive_rate"),
        population_share.alias("population_share"),
        capture_rate.alias("band_positive_capture_rate"),
        (capture_rate / population_share).alias("lift"),
        F.expr("last_position AS cumulative_record_count"),
        cumulative_population_share.alias("cumulative_population_rate"),
        F.expr("positives_so_far AS cumulative_positive_cases"),
        cumulative_capture_rate.alias("cumulative_capture_rate"),
        (cumulative_capture_rate / cumulative_population_share).alias(
            "cumulative_lift"
        ),
    )


def top_risk_groups(
    scored: DataFrame,
    id_column: str,
    by: Sequence[str] = (),
    fractions: Sequence[float] = (0.05, 0.1, 0.2),
    has_copies: bool = False,
) -> DataFrame:
    """Compute capture rate and lift for each top fraction of a group's rows, ranked by risk.

    The row count for a fraction is ``ceil(group_size * fraction)``, computed in double precision.
    """
    validate_fractions(fractions)
    cutoffs = sorted({float(fraction) for fraction in fractions})

    def count_cutoffs_exceeded(position: Column, group_size: Column) -> Column:
        return sum(
            (position > F.ceil(group_size * cutoff)).cast("int") for cutoff in cutoffs
        )

    order = descending_risk_order(id_column)
    totals = band_totals(
        scored, id_column, by, order, count_cutoffs_exceeded, has_copies
    )
    population_share = F.expr("last_position / group_size")
    capture_rate = divide_or_zero("positives_so_far", "all_positives")
    return (
        _with_cumulative_totals(totals, by)
        .withColumn("requested_top_percentage", F.explode(F.lit(cutoffs)))
        .where("last_position = ceil(group_size * requested_top_percentage)")
        .select(
            *by,
            "requested_top_percentage",
            F.expr("last_position AS record_count"),
            population_share.alias("actual_population_rate"),
            F.expr("positives_so_far AS positive_cases"),
            capture_rate.alias("positive_capture_rate"),
            F.expr("positives_so_far / last_position AS observed_positive_rate"),
            F.expr("scores_so_far / last_position AS average_predicted_probability"),
            (capture_rate / population_share).alias("lift"),
        )
    )


def _with_cumulative_totals(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add cumulative sums and group totals. These windows process only one row per band."""
    running_window = Window.partitionBy(*by).orderBy("segment")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return totals.withColumns(
        {
            "positives_so_far": F.sum("positives").over(running_window),
            "scores_so_far": F.sum("scores").over(running_window),
            "all_positives": F.sum("positives").over(full_window),
        }
    )
